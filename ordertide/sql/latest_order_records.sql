SELECT doc_id, order_id, user_id, amount, currency, created_at, promo_code FROM latest
