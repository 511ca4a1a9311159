SELECT * FROM mart_ratings_aggregated
