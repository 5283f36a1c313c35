SELECT strftime(order_date, '%Y-%m') AS month, count(DISTINCT order_id) AS orders
FROM fact GROUP BY month ORDER BY month
