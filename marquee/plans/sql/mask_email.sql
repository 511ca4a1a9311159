SELECT user_id, CASE WHEN email = '' THEN email ELSE substr(sha256(email), 1, 16) END AS email_hash
FROM users
