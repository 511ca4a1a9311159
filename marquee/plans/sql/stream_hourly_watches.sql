, counted AS (
  SELECT DISTINCT seq, movie_id, watched_at FROM watch_events WHERE movie_id IS NOT NULL AND watched_at IS NOT NULL),
judged AS (
  SELECT *, COALESCE(MAX(watched_at) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                     - watched_at > INTERVAL 24 HOUR, FALSE) AS is_late
  FROM counted)
SELECT movie_id, date_trunc('hour', watched_at) AS hour_start,
       COUNT(*) FILTER (NOT is_late) AS watches, COUNT(*) FILTER (is_late) AS late
FROM judged GROUP BY ALL
