SELECT user_id,
       CAST(row_number() OVER (PARTITION BY user_id ORDER BY interaction_score DESC, movie_id) AS INTEGER) AS rank,
       movie_id, interaction_score AS score
FROM mart_user_movie_matrix WHERE interaction_score IS NOT NULL
QUALIFY rank <= 5
