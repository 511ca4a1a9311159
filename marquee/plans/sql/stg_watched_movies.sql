SELECT * FROM stg_watched_movies
