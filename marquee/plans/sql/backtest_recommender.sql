#include _model
, seen AS (SELECT DISTINCT user_id, movie_id FROM watched_movies),
fresh AS (
  SELECT DISTINCT e.user_id, e.movie_id FROM watch_events e
  WHERE e.user_id IN (SELECT user_id FROM users) AND e.movie_id IN (SELECT movie_id FROM movies)
    AND NOT EXISTS (SELECT 1 FROM seen s WHERE s.user_id = e.user_id AND s.movie_id = e.movie_id)),
popularity AS (
  SELECT m.movie_id, m.imdb_rating,
         COALESCE((SELECT AVG(CAST(r.rating AS DECIMAL(18,1))) FROM ratings r WHERE r.movie_id = m.movie_id), 0) AS mean
  FROM movies m),
places AS (
  SELECT movie_id, row_number() OVER (ORDER BY round(mean, 12) DESC, imdb_rating DESC NULLS FIRST, movie_id) AS place
  FROM popularity),
candidates AS (
  SELECT 'ml_model_nmf' AS source, user_id, movie_id, -score AS worse FROM scored
  UNION ALL
  SELECT 'fallback_sql', u.user_id, p.movie_id, p.place FROM (SELECT DISTINCT user_id FROM users) u CROSS JOIN places p),
best AS (
  SELECT source, user_id, movie_id,
         row_number() OVER (PARTITION BY source, user_id ORDER BY worse, movie_id) AS rank
  FROM candidates c
  WHERE NOT EXISTS (SELECT 1 FROM seen s WHERE s.user_id = c.user_id AND s.movie_id = c.movie_id)
  QUALIFY rank <= 5),
recs AS (SELECT * FROM best WHERE movie_id IN (SELECT movie_id FROM movies)),
judged AS (
  SELECT user_id, COUNT(*) AS watched FROM fresh
  WHERE user_id IN (SELECT user_id FROM recs WHERE source = 'ml_model_nmf')
    AND user_id IN (SELECT user_id FROM recs WHERE source = 'fallback_sql')
  GROUP BY user_id),
per_user AS (
  SELECT r.source, r.user_id, COUNT(*) AS recommended, COUNT(f.movie_id) AS hits, ANY_VALUE(j.watched) AS watched,
         MIN(CASE WHEN f.movie_id IS NOT NULL THEN r.rank END) AS first_hit
  FROM recs r JOIN judged j USING (user_id)
  LEFT JOIN fresh f ON f.user_id = r.user_id AND f.movie_id = r.movie_id
  GROUP BY r.source, r.user_id)
SELECT s.source, COUNT(p.user_id) AS users, CAST(COALESCE(SUM(recommended), 0) AS BIGINT) AS recommended,
       CAST(COALESCE(SUM(hits), 0) AS BIGINT) AS hits, SUM(hits) / SUM(recommended) AS precision,
       AVG(hits / watched) AS recall, AVG(CASE WHEN p.user_id IS NULL THEN NULL WHEN hits > 0 THEN 1.0::DOUBLE ELSE 0 END) AS hit_rate,
       AVG(CASE WHEN p.user_id IS NULL THEN NULL ELSE COALESCE(1.0::DOUBLE / first_hit, 0) END) AS mrr
FROM (VALUES ('ml_model_nmf'), ('fallback_sql')) s(source) LEFT JOIN per_user p ON p.source = s.source
GROUP BY s.source
