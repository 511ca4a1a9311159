SELECT movie_id, title, description, genre, release_year, director, duration_minutes,
       CAST(imdb_rating AS DOUBLE) AS imdb_rating
FROM movies WHERE movie_id IN (SELECT movie_id FROM watch_events WHERE movie_id IS NOT NULL)
