SELECT user_id, username, email, first_name, last_name, city, state, country, age
FROM users WHERE user_id IN (SELECT user_id FROM rating_events WHERE user_id IS NOT NULL)
