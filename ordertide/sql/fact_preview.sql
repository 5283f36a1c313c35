SELECT * FROM fact
ORDER BY created_at DESC, order_id NULLS FIRST, user_id NULLS FIRST, sku NULLS FIRST, qty NULLS FIRST,
         price NULLS FIRST, line_total NULLS FIRST, amount NULLS FIRST, currency NULLS FIRST,
         order_date NULLS FIRST, order_year NULLS FIRST, order_month NULLS FIRST, order_day NULLS FIRST,
         promo_code NULLS FIRST
LIMIT 10
