SELECT 'user_lookup' AS table_name, user_id AS key_value, count(*) AS n_rows,
       count(DISTINCT (email, created_at, country)) AS n_versions,
       count(DISTINCT (email, created_at, country)) > 1 AS conflicting
FROM user_lookup GROUP BY user_id HAVING count(*) > 1
UNION ALL
SELECT 'product_lookup', sku, count(*), count(DISTINCT (name, category, price)),
       count(DISTINCT (name, category, price)) > 1
FROM product_lookup GROUP BY sku HAVING count(*) > 1
