, run AS (
  SELECT run_id FROM model_runs
  WHERE lower(experiment) LIKE '%streamhall%' AND status = 'FINISHED'
  ORDER BY start_time DESC NULLS LAST, run_id LIMIT 1)
SELECT 'user' AS side, user_id AS id, features FROM user_factors WHERE run_id IN (SELECT run_id FROM run)
UNION ALL
SELECT 'movie', movie_id, features FROM movie_factors WHERE run_id IN (SELECT run_id FROM run)
