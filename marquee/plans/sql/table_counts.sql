SELECT 'source' AS layer, 'users' AS table_name, CAST(COUNT(*) AS BIGINT) AS row_count FROM users
UNION ALL SELECT 'source', 'movies', COUNT(*) FROM movies
UNION ALL SELECT 'source', 'watched_movies', COUNT(*) FROM watched_movies
UNION ALL SELECT 'source', 'ratings', COUNT(*) FROM ratings
UNION ALL SELECT 'raw', 'users', COUNT(*) FROM raw_users
UNION ALL SELECT 'raw', 'movies', COUNT(*) FROM raw_movies
UNION ALL SELECT 'raw', 'watched_movies', COUNT(*) FROM raw_watched_movies
UNION ALL SELECT 'raw', 'ratings', COUNT(*) FROM raw_ratings
UNION ALL SELECT 'staging', 'stg_users', COUNT(*) FROM stg_users
UNION ALL SELECT 'staging', 'stg_movies', COUNT(*) FROM stg_movies
UNION ALL SELECT 'staging', 'stg_watched_movies', COUNT(*) FROM stg_watched_movies
UNION ALL SELECT 'staging', 'stg_ratings', COUNT(*) FROM stg_ratings
UNION ALL SELECT 'mart', 'mart_users', COUNT(*) FROM mart_users
UNION ALL SELECT 'mart', 'mart_movies', COUNT(*) FROM mart_movies
UNION ALL SELECT 'mart', 'mart_ratings_aggregated', COUNT(*) FROM mart_ratings_aggregated
UNION ALL SELECT 'mart', 'mart_user_movie_matrix', COUNT(*) FROM mart_user_movie_matrix
