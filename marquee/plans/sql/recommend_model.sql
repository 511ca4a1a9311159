#include _model
, top AS (
  SELECT s.user_id,
         CAST(row_number() OVER (PARTITION BY s.user_id ORDER BY s.score DESC, s.movie_id) AS INTEGER) AS rank,
         s.movie_id, s.score
  FROM scored s
  WHERE NOT EXISTS (SELECT 1 FROM watched_movies w WHERE w.user_id = s.user_id AND w.movie_id = s.movie_id)
  QUALIFY rank <= 5),
scaled AS (
  SELECT user_id, rank, movie_id,
         CASE WHEN MAX(score) OVER (PARTITION BY user_id) > 0
              THEN 5.0::DOUBLE * score / MAX(score) OVER (PARTITION BY user_id) ELSE score END AS score
  FROM top)
SELECT s.user_id, s.rank, s.movie_id, mv.title, s.score, 'ml_model_nmf' AS source
FROM scaled s JOIN movies mv ON mv.movie_id = s.movie_id
