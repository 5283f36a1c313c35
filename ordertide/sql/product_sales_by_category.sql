SELECT dp.category, dp.sku, dp.name,
       CAST(sum(f.qty) AS BIGINT) AS total_quantity_sold,
       CAST(sum(f.line_total) AS DECIMAL(18, 2)) AS total_revenue
FROM fact f JOIN dim_product dp ON f.sku = dp.sku
GROUP BY dp.category, dp.sku, dp.name
ORDER BY dp.category, total_revenue DESC NULLS LAST, dp.sku
