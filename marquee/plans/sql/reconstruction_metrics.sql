#include _model
, err AS (
  SELECT s.score AS p, COALESCE(m.value, 0.0::DOUBLE) AS v
  FROM scored s LEFT JOIN matrix m ON m.user_id = s.user_id AND m.movie_id = s.movie_id)
SELECT (SELECT run_id FROM run) AS run_id, CAST(COUNT(*) AS BIGINT) AS cells,
       sqrt(SUM((v - p) * (v - p)) / COUNT(*)) AS rmse, SUM(abs(v - p)) / COUNT(*) AS mae,
       sqrt(SUM((v - p) * (v - p))) AS reconstruction_error
FROM err
