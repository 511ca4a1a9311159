SELECT run_id, experiment, run_name, start_time, TRY_CAST(params['n_components'] AS INTEGER) AS n_components
FROM model_runs
WHERE lower(experiment) LIKE '%streamhall%' AND status = 'FINISHED'
ORDER BY start_time DESC NULLS LAST, run_id
LIMIT 1
