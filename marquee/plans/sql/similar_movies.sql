#include _model
, units AS (
  SELECT movie_id, list_transform(h, lambda x: x / sqrt(list_dot_product(h, h))) AS u
  FROM mf WHERE list_dot_product(h, h) > 0 AND movie_id IN (SELECT movie_id FROM movies)),
pairs AS (
  SELECT a.movie_id, b.movie_id AS similar_movie_id, list_dot_product(a.u, b.u) AS similarity
  FROM units a JOIN units b ON a.movie_id <> b.movie_id),
nearest AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY movie_id
                                    ORDER BY round(similarity, 9) DESC, similar_movie_id) AS INTEGER) AS rank
  FROM pairs QUALIFY rank <= 5)
SELECT n.movie_id, n.rank, n.similar_movie_id, m.title, n.similarity
FROM nearest n JOIN movies m ON m.movie_id = n.similar_movie_id
