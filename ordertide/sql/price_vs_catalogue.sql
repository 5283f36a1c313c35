SELECT f.sku, dp.price AS list_price, count(*) AS lines,
       count(*) FILTER (WHERE f.price < dp.price) AS below,
       count(*) FILTER (WHERE f.price = dp.price) AS equal,
       count(*) FILTER (WHERE f.price > dp.price) AS above,
       min(f.price) AS min_price, max(f.price) AS max_price
FROM fact f JOIN dim_product dp ON f.sku = dp.sku AND dp.price > 0
GROUP BY f.sku, dp.price
