, given AS (
  SELECT user_id, movie_id, rating, rated_at, 0 AS priority, rating_id AS id
  FROM ratings WHERE rating IS NOT NULL AND rated_at IS NOT NULL
  UNION ALL
  SELECT user_id, movie_id, CAST(round(CAST(rating AS DECIMAL(18,6)), 1) AS DECIMAL(2,1)), rated_at, 1, seq
  FROM (SELECT DISTINCT * FROM rating_events)
  WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rating BETWEEN 1 AND 5 AND rated_at IS NOT NULL),
found AS (
  SELECT w.seq, w.user_id, w.movie_id, w.watched_at, g.movie_id AS rated_movie_id, g.rating, g.rated_at,
         row_number() OVER (PARTITION BY w.seq ORDER BY g.rated_at DESC NULLS LAST, g.priority DESC, g.id DESC) AS place
  FROM (SELECT DISTINCT * FROM watch_events) w
  LEFT JOIN given g ON g.user_id = w.user_id AND g.rated_at < w.watched_at)
SELECT seq, user_id, movie_id, watched_at, rated_movie_id, rating, rated_at FROM found WHERE place = 1
