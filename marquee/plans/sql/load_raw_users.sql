SELECT * FROM raw_users
