SELECT 'mart_users' AS mart, CAST(COUNT(*) AS BIGINT) AS row_count FROM mart_users
UNION ALL SELECT 'mart_movies', COUNT(*) FROM mart_movies
UNION ALL SELECT 'mart_ratings_aggregated', COUNT(*) FROM mart_ratings_aggregated
UNION ALL SELECT 'mart_user_movie_matrix', COUNT(*) FROM mart_user_movie_matrix
