SELECT 'mart_users' AS mart, 'user_count' AS metric, CAST(COUNT(*) AS DOUBLE) AS value FROM mart_users
UNION ALL SELECT 'mart_users', 'avg_movies_watched', AVG(total_movies_watched) FROM mart_users
UNION ALL SELECT 'mart_movies', 'genre_count', CAST(COUNT(*) AS DOUBLE) FROM mart_movies
UNION ALL SELECT 'mart_movies', 'sum_total_watches', CAST(SUM(total_watches) AS DOUBLE) FROM mart_movies
UNION ALL SELECT 'mart_movies', 'avg_user_rating', AVG(average_user_rating) FROM mart_movies
UNION ALL SELECT 'mart_user_movie_matrix', 'avg_interaction', AVG(interaction_score) FROM mart_user_movie_matrix
UNION ALL SELECT 'mart_ratings_aggregated', 'sum_total_ratings', CAST(SUM(total_ratings) AS DOUBLE) FROM mart_ratings_aggregated
UNION ALL SELECT 'mart_ratings_aggregated', 'avg_rating_agg', AVG(average_rating) FROM mart_ratings_aggregated
UNION ALL SELECT 'mart_ratings_aggregated', 'avg_like_percentage', AVG(like_percentage) FROM mart_ratings_aggregated
