, bars AS (
  SELECT m.movie_id, CAST(m.imdb_rating AS DOUBLE) / 2 AS x_imdb, r.mean AS x_user
  FROM movies m
  LEFT JOIN (SELECT movie_id, AVG(CAST(rating AS DOUBLE)) AS mean FROM ratings
             WHERE rating IS NOT NULL GROUP BY movie_id) r ON r.movie_id = m.movie_id)
SELECT movie_id,
       CASE WHEN x_imdb IS NOT NULL THEN
         repeat('★', CAST(floor(x_imdb) AS INTEGER))
         || CASE WHEN x_imdb - floor(x_imdb) >= 0.5 THEN '½' ELSE '' END
         || repeat('☆', 5 - CAST(floor(x_imdb) AS INTEGER) - CASE WHEN x_imdb - floor(x_imdb) >= 0.5 THEN 1 ELSE 0 END)
       END AS imdb_stars,
       CASE WHEN x_user IS NOT NULL THEN
         repeat('★', CAST(floor(x_user) AS INTEGER))
         || CASE WHEN x_user - floor(x_user) >= 0.5 THEN '½' ELSE '' END
         || repeat('☆', 5 - CAST(floor(x_user) AS INTEGER) - CASE WHEN x_user - floor(x_user) >= 0.5 THEN 1 ELSE 0 END)
       END AS user_stars
FROM bars
