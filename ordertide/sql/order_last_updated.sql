SELECT order_id, user_id, max(created_at) AS last_updated FROM fact GROUP BY order_id, user_id
