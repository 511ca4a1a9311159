, matrix AS (
  SELECT user_id, movie_id, AVG(interaction_score) AS value
  FROM mart_user_movie_matrix WHERE interaction_score IS NOT NULL GROUP BY user_id, movie_id),
shape AS (
  SELECT CAST(COUNT(DISTINCT user_id) AS BIGINT) AS num_users, CAST(COUNT(DISTINCT movie_id) AS BIGINT) AS num_movies,
         CAST(COUNT(*) FILTER (WHERE value <> 0) AS BIGINT) AS nonzero FROM matrix)
SELECT num_users, num_movies, num_users * num_movies AS cells, nonzero,
       1.0::DOUBLE - nonzero / (num_users * num_movies)::DOUBLE AS sparsity
FROM shape
