SELECT * FROM stg_movies
