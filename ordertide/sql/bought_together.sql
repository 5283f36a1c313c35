, line AS (SELECT DISTINCT order_id, sku FROM fact),
pair AS (SELECT a.sku, b.sku AS other_sku, count(*) AS shared FROM line a JOIN line b USING (order_id) WHERE a.sku <> b.sku GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY sku ORDER BY shared DESC, other_sku) AS rank FROM pair)
SELECT sku, rank::int AS rank, other_sku, shared AS shared_order_count, n AS sku_order_count, shared / n AS share
FROM ranked JOIN (SELECT sku, count(*) AS n FROM line GROUP BY sku) USING (sku) WHERE rank <= 5
