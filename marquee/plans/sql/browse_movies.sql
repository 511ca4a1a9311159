SELECT * FROM (
  SELECT row_number() OVER (ORDER BY imdb_rating DESC NULLS FIRST, movie_id ASC) AS position,
         movie_id, title, genre, release_year, CAST(imdb_rating AS DOUBLE) AS imdb_rating
  FROM movies WHERE genre = 'Drama')
WHERE position > 5 AND position <= 25
