SELECT order_date, count(DISTINCT order_id) AS total_orders, count(*) AS total_items,
       CAST(sum(line_total) AS DECIMAL(18, 2)) AS total_revenue,
       CAST(sum(amount) AS DOUBLE) / count(amount) AS avg_order_value
FROM fact GROUP BY order_date ORDER BY order_date DESC
