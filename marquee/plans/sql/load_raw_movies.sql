SELECT * FROM raw_movies
