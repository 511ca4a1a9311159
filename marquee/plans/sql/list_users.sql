SELECT row_number() OVER (ORDER BY user_id) AS position,
       user_id, username, email, first_name, last_name, city, state, country, age
FROM users
