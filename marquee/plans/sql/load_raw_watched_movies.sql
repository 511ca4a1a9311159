SELECT * FROM raw_watched_movies
