, pop AS (
  SELECT m.movie_id, m.title, CAST(m.imdb_rating AS DOUBLE) AS imdb_rating,
         COALESCE((SELECT AVG(CAST(r.rating AS DOUBLE)) FROM ratings r
                   WHERE r.movie_id = m.movie_id AND r.rating IS NOT NULL), 0.0::DOUBLE) AS popularity
  FROM movies m)
SELECT u.user_id,
       CAST(row_number() OVER (PARTITION BY u.user_id
                               ORDER BY p.popularity DESC, p.imdb_rating DESC NULLS FIRST, p.movie_id) AS INTEGER) AS rank,
       p.movie_id, p.title, p.popularity AS score, 'fallback_sql' AS source
FROM users u CROSS JOIN pop p
WHERE NOT EXISTS (SELECT 1 FROM watched_movies w WHERE w.user_id = u.user_id AND w.movie_id = p.movie_id)
QUALIFY rank <= 5
