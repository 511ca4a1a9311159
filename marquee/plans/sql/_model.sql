, run AS (
  SELECT run_id FROM model_runs
  WHERE lower(experiment) LIKE '%streamhall%' AND status = 'FINISHED'
  ORDER BY start_time DESC NULLS LAST, run_id LIMIT 1),
uf AS (SELECT user_id, features AS w FROM user_factors WHERE run_id IN (SELECT run_id FROM run)),
mf AS (SELECT movie_id, features AS h FROM movie_factors WHERE run_id IN (SELECT run_id FROM run)),
matrix AS (
  SELECT user_id, movie_id, AVG(interaction_score) AS value
  FROM mart_user_movie_matrix WHERE interaction_score IS NOT NULL GROUP BY user_id, movie_id),
scored AS (
  SELECT uf.user_id, mf.movie_id, list_dot_product(uf.w, mf.h) AS score FROM uf CROSS JOIN mf)
