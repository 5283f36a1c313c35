SELECT user_id, email, created_at, country FROM users
