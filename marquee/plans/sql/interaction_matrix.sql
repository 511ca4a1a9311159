SELECT user_id, movie_id, AVG(interaction_score) AS value
FROM mart_user_movie_matrix WHERE interaction_score IS NOT NULL
GROUP BY user_id, movie_id
