-- The raw, staging and mart layers over the operational tables, in DuckDB SQL.
WITH
raw_users AS (
  SELECT user_id, username,
         CASE WHEN email = '' THEN email ELSE substr(sha256(email), 1, 16) END AS email,
         CASE WHEN first_name IS NULL OR length(first_name) = 0 THEN first_name
              WHEN length(first_name) = 1 THEN '***'
              ELSE substr(first_name, 1, 1) || repeat('*', length(first_name) - 1) END AS first_name,
         CASE WHEN last_name IS NULL OR length(last_name) = 0 THEN last_name
              WHEN length(last_name) = 1 THEN '***'
              ELSE substr(last_name, 1, 1) || repeat('*', length(last_name) - 1) END AS last_name,
         city, state, country, age, date_trunc('second', created_at) AS created_at
  FROM users),
raw_movies AS (
  SELECT movie_id, title, description, genre, release_year, director, duration_minutes,
         CAST(imdb_rating AS DOUBLE) AS imdb_rating, date_trunc('second', created_at) AS created_at
  FROM movies),
raw_watched_movies AS (
  SELECT watched_id, user_id, movie_id, date_trunc('second', watched_at) AS watched_at
  FROM watched_movies),
raw_ratings AS (
  SELECT rating_id, user_id, movie_id, CAST(rating AS DOUBLE) AS rating,
         CAST(liked AS INTEGER) AS liked, date_trunc('second', rated_at) AS rated_at
  FROM ratings),
stg_users AS (
  SELECT user_id, username, city, state, country, age, created_at
  FROM raw_users WHERE user_id IS NOT NULL),
stg_movies AS (
  SELECT * FROM raw_movies WHERE movie_id IS NOT NULL),
stg_watched_movies AS (
  SELECT * FROM raw_watched_movies WHERE user_id IS NOT NULL AND movie_id IS NOT NULL),
stg_ratings AS (
  SELECT * FROM raw_ratings WHERE user_id IS NOT NULL AND movie_id IS NOT NULL),
watched_interactions AS (
  SELECT w.user_id, u.username, w.movie_id, m.title, 1 AS watched,
         COALESCE(r.rating, 0.0::DOUBLE) AS rating, COALESCE(r.liked, 0) AS liked,
         0.7::DOUBLE * COALESCE(r.rating, 0.0::DOUBLE) + 0.3::DOUBLE * COALESCE(r.liked, 0) AS interaction_score
  FROM stg_watched_movies w
  LEFT JOIN stg_ratings r ON r.user_id = w.user_id AND r.movie_id = w.movie_id
  LEFT JOIN stg_users u ON u.user_id = w.user_id
  LEFT JOIN stg_movies m ON m.movie_id = w.movie_id),
rated_only_interactions AS (
  SELECT r.user_id, u.username, r.movie_id, m.title, 0 AS watched, r.rating, r.liked,
         0.7::DOUBLE * r.rating + 0.3::DOUBLE * r.liked AS interaction_score
  FROM stg_ratings r
  LEFT JOIN stg_users u ON u.user_id = r.user_id
  LEFT JOIN stg_movies m ON m.movie_id = r.movie_id
  WHERE NOT EXISTS (SELECT 1 FROM stg_watched_movies w
                    WHERE w.user_id = r.user_id AND w.movie_id = r.movie_id)),
mart_user_movie_matrix AS (
  SELECT * FROM watched_interactions UNION ALL SELECT * FROM rated_only_interactions),
mart_users AS (
  SELECT u.user_id, u.username, u.city, u.state, u.country, u.age,
         CAST(COALESCE(w.n, 0) AS BIGINT) AS total_movies_watched,
         CAST(COALESCE(r.n, 0) AS BIGINT) AS total_ratings,
         r.mean AS average_rating, u.created_at
  FROM stg_users u
  LEFT JOIN (SELECT user_id, COUNT(DISTINCT movie_id) AS n FROM stg_watched_movies GROUP BY user_id) w
    ON w.user_id = u.user_id
  LEFT JOIN (SELECT user_id, COUNT(DISTINCT movie_id) AS n, AVG(rating) AS mean
             FROM stg_ratings GROUP BY user_id) r
    ON r.user_id = u.user_id),
mart_movies AS (
  SELECT m.movie_id, m.title, m.genre, m.release_year, m.director, m.duration_minutes, m.imdb_rating,
         CAST(COALESCE(w.n, 0) AS BIGINT) AS total_watches,
         CAST(COALESCE(r.n, 0) AS BIGINT) AS total_ratings,
         r.mean AS average_user_rating, m.created_at
  FROM stg_movies m
  LEFT JOIN (SELECT movie_id, COUNT(DISTINCT user_id) AS n FROM stg_watched_movies GROUP BY movie_id) w
    ON w.movie_id = m.movie_id
  LEFT JOIN (SELECT movie_id, COUNT(DISTINCT user_id) AS n, AVG(rating) AS mean
             FROM stg_ratings GROUP BY movie_id) r
    ON r.movie_id = m.movie_id),
mart_ratings_aggregated AS (
  SELECT a.movie_id, m.title, a.total_ratings, a.average_rating, a.total_likes,
         100.0::DOUBLE * a.total_likes / a.total_ratings AS like_percentage,
         TIMESTAMP '2026-01-08 00:00:00' AS last_updated
  FROM (SELECT movie_id, CAST(COUNT(*) AS BIGINT) AS total_ratings, AVG(rating) AS average_rating,
               CAST(SUM(liked) AS BIGINT) AS total_likes
        FROM stg_ratings GROUP BY movie_id) a
  LEFT JOIN stg_movies m ON m.movie_id = a.movie_id)
