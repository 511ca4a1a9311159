SELECT * FROM mart_movies
