SELECT * FROM raw_ratings
