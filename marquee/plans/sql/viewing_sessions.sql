, requests AS (
  SELECT DISTINCT seq, user_id, movie_id, watched_at FROM watch_events
  WHERE user_id IS NOT NULL AND watched_at IS NOT NULL),
starts AS (
  SELECT *, COALESCE(watched_at - lag(watched_at) OVER w > INTERVAL 3 HOUR, TRUE) AS starts
  FROM requests WINDOW w AS (PARTITION BY user_id ORDER BY watched_at, seq)),
numbered AS (
  SELECT *, SUM(starts::INTEGER) OVER (PARTITION BY user_id ORDER BY watched_at, seq) AS session FROM starts)
SELECT user_id, CAST(session AS INTEGER) AS session, MIN(watched_at) AS started_at, MAX(watched_at) AS ended_at,
       COUNT(*) AS requests, COUNT(DISTINCT movie_id) AS movies
FROM numbered GROUP BY user_id, session
