, matrix AS (
  SELECT user_id, movie_id FROM mart_user_movie_matrix WHERE interaction_score IS NOT NULL)
SELECT CAST(least(10, least(COUNT(DISTINCT user_id), COUNT(DISTINCT movie_id)) - 1) AS INTEGER) AS n_components
FROM matrix
