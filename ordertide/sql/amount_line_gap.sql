SELECT order_id, max(amount) AS amount,
       CAST(sum(line_total) AS DECIMAL(18, 2)) AS lines_total,
       CAST(max(amount) - sum(line_total) AS DECIMAL(18, 2)) AS gap
FROM fact GROUP BY order_id HAVING max(amount) IS NOT NULL
