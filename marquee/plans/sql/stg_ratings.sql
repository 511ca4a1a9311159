SELECT * FROM stg_ratings
