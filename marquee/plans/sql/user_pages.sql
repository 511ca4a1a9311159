#include _model
, chosen AS (
  SELECT user_id FROM users WHERE user_id IN (SELECT user_id FROM rating_events)),
top AS (
  SELECT s.user_id, row_number() OVER (PARTITION BY s.user_id ORDER BY s.score DESC, s.movie_id) AS rank, s.movie_id, s.score
  FROM scored s SEMI JOIN chosen c ON c.user_id = s.user_id
  WHERE NOT EXISTS (SELECT 1 FROM watched_movies w WHERE w.user_id = s.user_id AND w.movie_id = s.movie_id)
  QUALIFY rank <= 10),
from_model AS (
  SELECT t.user_id, t.rank, t.movie_id, 'ml_model_nmf' AS source,
         t.score * CASE WHEN b.best > 0 THEN 5.0::DOUBLE / b.best ELSE 1 END AS score
  FROM top t JOIN (SELECT user_id, MAX(score) AS best FROM top GROUP BY user_id) b ON b.user_id = t.user_id
  SEMI JOIN movies m ON m.movie_id = t.movie_id),
pop AS (
  SELECT m.movie_id, m.imdb_rating,
         COALESCE((SELECT AVG(CAST(r.rating AS DOUBLE)) FROM ratings r WHERE r.movie_id = m.movie_id), 0) AS score
  FROM movies m),
from_popularity AS (
  SELECT c.user_id,
         row_number() OVER (PARTITION BY c.user_id ORDER BY p.score DESC, p.imdb_rating DESC NULLS FIRST, p.movie_id) AS rank,
         p.movie_id, 'fallback_sql' AS source, p.score
  FROM chosen c CROSS JOIN pop p
  WHERE c.user_id NOT IN (SELECT user_id FROM from_model)
    AND NOT EXISTS (SELECT 1 FROM watched_movies w WHERE w.user_id = c.user_id AND w.movie_id = p.movie_id)
  QUALIFY rank <= 10),
sections(user_id, section, position, movie_id, value, liked, source, happened_at) AS (
  SELECT user_id, 'watched', row_number() OVER (PARTITION BY user_id ORDER BY watched_at DESC NULLS FIRST, movie_id),
         movie_id, NULL, NULL, NULL, watched_at
  FROM watched_movies SEMI JOIN movies USING (movie_id)
  UNION ALL
  SELECT user_id, 'rated', row_number() OVER (PARTITION BY user_id ORDER BY rated_at DESC NULLS FIRST, movie_id),
         movie_id, rating, liked, NULL, rated_at
  FROM ratings SEMI JOIN movies USING (movie_id)
  UNION ALL SELECT user_id, 'recommended', rank, movie_id, score, NULL, source, NULL FROM from_model
  UNION ALL SELECT user_id, 'recommended', rank, movie_id, score, NULL, source, NULL FROM from_popularity)
SELECT s.user_id, s.section, CAST(s.position AS INTEGER) AS position, s.movie_id, m.title, m.genre,
       CAST(s.value AS DOUBLE) AS value, s.liked, s.source, s.happened_at
FROM sections s SEMI JOIN chosen c ON c.user_id = s.user_id JOIN movies m ON m.movie_id = s.movie_id
