SELECT du.country, count(DISTINCT du.user_id) AS total_users,
       count(DISTINCT f.order_id) AS total_orders,
       CAST(sum(f.line_total) AS DECIMAL(18, 2)) AS total_revenue,
       CAST(sum(f.amount) AS DOUBLE) / count(f.amount) AS avg_order_value
FROM dim_user du LEFT JOIN fact f ON du.user_id = f.user_id
GROUP BY du.country
ORDER BY total_revenue DESC NULLS LAST, du.country
