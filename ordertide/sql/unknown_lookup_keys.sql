SELECT 'user' AS kind, user_id AS key_value, count(*) AS refs FROM latest
WHERE user_id NOT IN (SELECT user_id FROM user_lookup) GROUP BY user_id
UNION ALL
SELECT 'sku' AS kind, sku AS key_value, count(*) AS refs FROM fact
WHERE sku NOT IN (SELECT sku FROM product_lookup) GROUP BY sku
