SELECT CAST(row_number() OVER (ORDER BY total_revenue DESC, sku, category, name) AS INTEGER) AS rank,
       category, sku, name, total_quantity_sold, total_revenue
FROM (
    SELECT dp.category, dp.sku, dp.name,
           CAST(coalesce(sum(f.qty), 0) AS BIGINT) AS total_quantity_sold,
           CAST(coalesce(sum(f.line_total), 0) AS DECIMAL(18, 2)) AS total_revenue
    FROM fact f JOIN dim_product dp ON f.sku = dp.sku
    GROUP BY dp.category, dp.sku, dp.name
)
QUALIFY rank <= 10
