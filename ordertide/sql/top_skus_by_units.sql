SELECT CAST(row_number() OVER (ORDER BY units DESC, sku) AS INTEGER) AS rank, sku, units
FROM (SELECT sku, CAST(coalesce(sum(qty), 0) AS BIGINT) AS units FROM fact GROUP BY sku)
QUALIFY rank <= 10
