, facts AS (
  SELECT 'watched' AS fact, watched_id AS row_id, user_id, movie_id FROM watched_movies
  UNION ALL
  SELECT 'rating', rating_id, user_id, movie_id FROM ratings),
flagged AS (
  SELECT f.*,
         NOT EXISTS (SELECT 1 FROM users u WHERE u.user_id = f.user_id) AS no_user,
         NOT EXISTS (SELECT 1 FROM movies m WHERE m.movie_id = f.movie_id) AS no_movie
  FROM facts f)
SELECT fact, row_id, user_id, movie_id,
       CASE WHEN no_user AND no_movie THEN 'both' WHEN no_user THEN 'user' ELSE 'movie' END AS missing
FROM flagged WHERE no_user OR no_movie
