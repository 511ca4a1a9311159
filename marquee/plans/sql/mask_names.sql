SELECT user_id, first_name AS first_name_masked, last_name AS last_name_masked FROM raw_users
