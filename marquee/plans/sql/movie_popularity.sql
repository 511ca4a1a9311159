SELECT m.movie_id, COALESCE(r.mean, 0.0::DOUBLE) AS popularity, CAST(COALESCE(r.n, 0) AS BIGINT) AS rating_count
FROM movies m
LEFT JOIN (SELECT movie_id, AVG(CAST(rating AS DOUBLE)) AS mean, COUNT(*) AS n
           FROM ratings WHERE rating IS NOT NULL GROUP BY movie_id) r ON r.movie_id = m.movie_id
