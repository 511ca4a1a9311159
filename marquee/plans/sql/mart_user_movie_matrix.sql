SELECT * FROM mart_user_movie_matrix
