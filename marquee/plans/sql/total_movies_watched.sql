SELECT CAST(SUM(total_watches) AS BIGINT) AS sum_total_watches FROM mart_movies
