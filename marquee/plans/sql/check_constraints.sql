SELECT 'users' AS table_name, 'pk_user_id' AS rule, CAST((SELECT COUNT(*) FROM users WHERE user_id IS NULL) + COALESCE((SELECT SUM(n) FROM (SELECT COUNT(*) AS n FROM users WHERE user_id IS NOT NULL GROUP BY user_id HAVING COUNT(*) > 1)), 0) AS BIGINT) AS violations
UNION ALL
SELECT 'users' AS table_name, 'unique_username' AS rule, CAST(COALESCE((SELECT SUM(n) FROM (SELECT COUNT(*) AS n FROM users WHERE username IS NOT NULL GROUP BY username HAVING COUNT(*) > 1)), 0) AS BIGINT) AS violations
UNION ALL
SELECT 'users' AS table_name, 'unique_email' AS rule, CAST(COALESCE((SELECT SUM(n) FROM (SELECT COUNT(*) AS n FROM users WHERE email IS NOT NULL GROUP BY email HAVING COUNT(*) > 1)), 0) AS BIGINT) AS violations
UNION ALL
SELECT 'users' AS table_name, 'not_null_username' AS rule, CAST((SELECT COUNT(*) FROM users WHERE username IS NULL) AS BIGINT) AS violations
UNION ALL
SELECT 'users' AS table_name, 'not_null_email' AS rule, CAST((SELECT COUNT(*) FROM users WHERE email IS NULL) AS BIGINT) AS violations
UNION ALL
SELECT 'users' AS table_name, 'length_username' AS rule, CAST((SELECT COUNT(*) FROM users WHERE length(username) > 100) AS BIGINT) AS violations
UNION ALL
SELECT 'users' AS table_name, 'length_email' AS rule, CAST((SELECT COUNT(*) FROM users WHERE length(email) > 255) AS BIGINT) AS violations
UNION ALL
SELECT 'users' AS table_name, 'length_first_name' AS rule, CAST((SELECT COUNT(*) FROM users WHERE length(first_name) > 100) AS BIGINT) AS violations
UNION ALL
SELECT 'users' AS table_name, 'length_last_name' AS rule, CAST((SELECT COUNT(*) FROM users WHERE length(last_name) > 100) AS BIGINT) AS violations
UNION ALL
SELECT 'users' AS table_name, 'length_city' AS rule, CAST((SELECT COUNT(*) FROM users WHERE length(city) > 100) AS BIGINT) AS violations
UNION ALL
SELECT 'users' AS table_name, 'length_state' AS rule, CAST((SELECT COUNT(*) FROM users WHERE length(state) > 2) AS BIGINT) AS violations
UNION ALL
SELECT 'users' AS table_name, 'length_country' AS rule, CAST((SELECT COUNT(*) FROM users WHERE length(country) > 100) AS BIGINT) AS violations
UNION ALL
SELECT 'movies' AS table_name, 'pk_movie_id' AS rule, CAST((SELECT COUNT(*) FROM movies WHERE movie_id IS NULL) + COALESCE((SELECT SUM(n) FROM (SELECT COUNT(*) AS n FROM movies WHERE movie_id IS NOT NULL GROUP BY movie_id HAVING COUNT(*) > 1)), 0) AS BIGINT) AS violations
UNION ALL
SELECT 'movies' AS table_name, 'not_null_title' AS rule, CAST((SELECT COUNT(*) FROM movies WHERE title IS NULL) AS BIGINT) AS violations
UNION ALL
SELECT 'movies' AS table_name, 'length_title' AS rule, CAST((SELECT COUNT(*) FROM movies WHERE length(title) > 255) AS BIGINT) AS violations
UNION ALL
SELECT 'movies' AS table_name, 'length_genre' AS rule, CAST((SELECT COUNT(*) FROM movies WHERE length(genre) > 100) AS BIGINT) AS violations
UNION ALL
SELECT 'movies' AS table_name, 'length_director' AS rule, CAST((SELECT COUNT(*) FROM movies WHERE length(director) > 255) AS BIGINT) AS violations
UNION ALL
SELECT 'watched_movies' AS table_name, 'pk_watched_id' AS rule, CAST((SELECT COUNT(*) FROM watched_movies WHERE watched_id IS NULL) + COALESCE((SELECT SUM(n) FROM (SELECT COUNT(*) AS n FROM watched_movies WHERE watched_id IS NOT NULL GROUP BY watched_id HAVING COUNT(*) > 1)), 0) AS BIGINT) AS violations
UNION ALL
SELECT 'watched_movies' AS table_name, 'not_null_user_id' AS rule, CAST((SELECT COUNT(*) FROM watched_movies WHERE user_id IS NULL) AS BIGINT) AS violations
UNION ALL
SELECT 'watched_movies' AS table_name, 'not_null_movie_id' AS rule, CAST((SELECT COUNT(*) FROM watched_movies WHERE movie_id IS NULL) AS BIGINT) AS violations
UNION ALL
SELECT 'watched_movies' AS table_name, 'unique_pair' AS rule, CAST(COALESCE((SELECT SUM(n) FROM (SELECT COUNT(*) AS n FROM watched_movies WHERE user_id IS NOT NULL AND movie_id IS NOT NULL GROUP BY user_id, movie_id HAVING COUNT(*) > 1)), 0) AS BIGINT) AS violations
UNION ALL
SELECT 'watched_movies' AS table_name, 'fk_user' AS rule, CAST((SELECT COUNT(*) FROM watched_movies x WHERE x.user_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM users p WHERE p.user_id = x.user_id)) AS BIGINT) AS violations
UNION ALL
SELECT 'watched_movies' AS table_name, 'fk_movie' AS rule, CAST((SELECT COUNT(*) FROM watched_movies x WHERE x.movie_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM movies p WHERE p.movie_id = x.movie_id)) AS BIGINT) AS violations
UNION ALL
SELECT 'ratings' AS table_name, 'pk_rating_id' AS rule, CAST((SELECT COUNT(*) FROM ratings WHERE rating_id IS NULL) + COALESCE((SELECT SUM(n) FROM (SELECT COUNT(*) AS n FROM ratings WHERE rating_id IS NOT NULL GROUP BY rating_id HAVING COUNT(*) > 1)), 0) AS BIGINT) AS violations
UNION ALL
SELECT 'ratings' AS table_name, 'not_null_user_id' AS rule, CAST((SELECT COUNT(*) FROM ratings WHERE user_id IS NULL) AS BIGINT) AS violations
UNION ALL
SELECT 'ratings' AS table_name, 'not_null_movie_id' AS rule, CAST((SELECT COUNT(*) FROM ratings WHERE movie_id IS NULL) AS BIGINT) AS violations
UNION ALL
SELECT 'ratings' AS table_name, 'range_rating' AS rule, CAST((SELECT COUNT(*) FROM ratings WHERE rating < 1 OR rating > 5) AS BIGINT) AS violations
UNION ALL
SELECT 'ratings' AS table_name, 'unique_pair' AS rule, CAST(COALESCE((SELECT SUM(n) FROM (SELECT COUNT(*) AS n FROM ratings WHERE user_id IS NOT NULL AND movie_id IS NOT NULL GROUP BY user_id, movie_id HAVING COUNT(*) > 1)), 0) AS BIGINT) AS violations
UNION ALL
SELECT 'ratings' AS table_name, 'fk_user' AS rule, CAST((SELECT COUNT(*) FROM ratings x WHERE x.user_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM users p WHERE p.user_id = x.user_id)) AS BIGINT) AS violations
UNION ALL
SELECT 'ratings' AS table_name, 'fk_movie' AS rule, CAST((SELECT COUNT(*) FROM ratings x WHERE x.movie_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM movies p WHERE p.movie_id = x.movie_id)) AS BIGINT) AS violations
