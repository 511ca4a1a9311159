SELECT user_id, movie_id,
       0.7::DOUBLE * COALESCE(CAST(rating AS DOUBLE), 0.0::DOUBLE)
     + 0.3::DOUBLE * COALESCE(CAST(liked AS INTEGER), 0) AS interaction_score
FROM ratings WHERE user_id IS NOT NULL AND movie_id IS NOT NULL
