SELECT order_date, count(DISTINCT order_id) AS total_orders,
       CAST(coalesce(sum(line_total), 0) AS DECIMAL(18, 2)) AS total_revenue,
       CAST(sum(amount) AS DOUBLE) / count(amount) AS avg_order_value
FROM fact WHERE order_date IS NOT NULL GROUP BY order_date ORDER BY order_date
