-- Shared CTEs: landed records parsed and validated, latest versions, fact
-- lines and both dimensions, over the tables order_docs, user_lookup and
-- product_lookup.  Each reference query appends one final SELECT.
WITH docs AS (
    SELECT doc_id, source_file, line_no, received_at, body,
           CASE WHEN json_valid(body) AND json_type(body::JSON) = 'OBJECT' THEN body::JSON END AS j
    FROM order_docs
),
fields AS (
    SELECT doc_id, source_file, line_no, received_at, body, j,
           json_extract_string(j, '$.order_id') AS order_id,
           json_extract_string(j, '$.user_id') AS user_id,
           json_extract_string(j, '$.created_at') AS created_at_text,
           CASE WHEN j IS NOT NULL AND NOT json_exists(j, '$.currency') THEN 'USD'
                ELSE json_extract_string(j, '$.currency') END AS currency,
           TRY_CAST(json_extract_string(j, '$.amount') AS DECIMAL(38, 6)) AS amount_given,
           json_type(j, '$.items') AS items_type,
           json_extract_string(j, '$.items') AS items_text,
           CASE WHEN json_type(j, '$.items') = 'ARRAY' THEN json_extract(j, '$.items[*]') END AS items_list,
           json_extract_string(j, '$.metadata.promo') AS promo_code
    FROM docs
),
itemized AS (
    SELECT *,
           list_transform(items_list, lambda x: {
               'is_object': json_type(x) = 'OBJECT',
               'sku': json_extract_string(x, '$.sku'),
               'qty_absent': json_type(x) = 'OBJECT' AND NOT json_exists(x, '$.qty'),
               'qty_given': json_exists(x, '$.qty') AND json_type(x, '$.qty') <> 'NULL',
               'qty_num': TRY_CAST(json_extract_string(x, '$.qty') AS DECIMAL(38, 6)),
               'price_given': json_exists(x, '$.price') AND json_type(x, '$.price') <> 'NULL',
               'price_num': TRY_CAST(json_extract_string(x, '$.price') AS DECIMAL(38, 6))
           }) AS it,
           CASE WHEN regexp_full_match(created_at_text,
                    '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?(Z|[+-][0-9]{2}:[0-9]{2})?)?')
                THEN timezone('UTC', TRY_CAST(
                    CASE WHEN regexp_matches(created_at_text, '(Z|[+-][0-9]{2}:[0-9]{2})$') THEN created_at_text
                         WHEN length(created_at_text) = 10 THEN created_at_text || 'T00:00:00Z'
                         ELSE created_at_text || 'Z' END AS TIMESTAMPTZ))
           END AS created_at
    FROM fields
),
parsed AS (
    SELECT *,
           CASE
               WHEN j IS NULL THEN 'malformed'
               WHEN coalesce(order_id, '') = '' OR coalesce(user_id, '') = '' THEN 'missing_id'
               WHEN coalesce(created_at_text, '') = '' THEN 'missing_created_at'
               WHEN created_at IS NULL THEN 'invalid_created_at'
               WHEN items_type IS NULL OR items_type = 'NULL'
                    OR (items_type = 'ARRAY' AND len(items_list) = 0)
                    OR (items_type = 'VARCHAR' AND items_text = '') THEN 'no_items'
               WHEN items_type <> 'ARRAY' THEN 'malformed'
               WHEN list_bool_or(list_transform(it, lambda e: NOT e.is_object
                        OR (e.qty_given AND (e.qty_num IS NULL OR e.qty_num <> floor(e.qty_num)))
                        OR (e.price_given AND e.price_num IS NULL))) THEN 'malformed'
               WHEN amount_given IS NULL
                    AND list_bool_or(list_transform(it, lambda e: e.is_object AND NOT e.qty_absent AND NOT e.qty_given))
                    THEN 'malformed'
           END AS reject_reason,
           list_sum(list_transform(it, lambda e: (CASE WHEN e.qty_absent THEN 0 ELSE e.qty_num END)
                                            * coalesce(e.price_num, 0))) AS backfill
    FROM itemized
),
valid AS (
    SELECT doc_id, source_file, line_no, received_at, order_id, user_id, currency, created_at, promo_code,
           coalesce(amount_given, CASE WHEN backfill > 0 THEN backfill END) AS amount,
           list_transform(it, lambda e: {
               'sku': e.sku,
               'qty': CASE WHEN e.qty_absent THEN 0 ELSE CAST(e.qty_num AS BIGINT) END,
               'price': coalesce(e.price_num, 0),
               'price_defaulted': NOT e.price_given
           }) AS items
    FROM parsed
    WHERE reject_reason IS NULL
),
latest AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id
                   ORDER BY created_at DESC, received_at DESC, source_file DESC, line_no DESC, doc_id DESC) AS rn
        FROM valid
    ) WHERE rn = 1
),
lines AS (
    SELECT order_id, user_id, amount, currency, created_at, promo_code, unnest(items) AS item
    FROM latest
),
fact AS (
    SELECT order_id, user_id, item.sku AS sku, TRY_CAST(item.qty AS INTEGER) AS qty,
           TRY_CAST(round(item.price, 2) AS DECIMAL(12, 2)) AS price,
           TRY_CAST(round(item.qty * item.price, 2) AS DECIMAL(12, 2)) AS line_total,
           TRY_CAST(round(amount, 2) AS DECIMAL(12, 2)) AS amount,
           currency,
           CAST(created_at AS DATE) AS order_date,
           CAST(year(created_at) AS INTEGER) AS order_year,
           CAST(month(created_at) AS INTEGER) AS order_month,
           CAST(day(created_at) AS INTEGER) AS order_day,
           created_at, promo_code
    FROM lines
    WHERE coalesce(item.sku, '') <> ''
),
missing_tokens AS (
    SELECT unnest(['', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN',
                   '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null']) AS token
),
users AS (
    SELECT user_id,
           CASE WHEN email IN (SELECT token FROM missing_tokens) THEN NULL ELSE email END AS email,
           CASE WHEN created_at IN (SELECT token FROM missing_tokens) THEN NULL ELSE created_at END AS created_at,
           CASE WHEN country IN (SELECT token FROM missing_tokens) THEN NULL ELSE country END AS country
    FROM user_lookup
),
products AS (
    SELECT sku,
           CASE WHEN name IN (SELECT token FROM missing_tokens) THEN NULL ELSE name END AS name,
           CASE WHEN category IN (SELECT token FROM missing_tokens) THEN NULL ELSE category END AS category,
           CASE WHEN price IN (SELECT token FROM missing_tokens) THEN NULL ELSE price END AS price
    FROM product_lookup
),
dim_user AS (
    SELECT f.user_id,
           coalesce(u.email, 'unknown@example.com') AS email,
           CASE WHEN regexp_full_match(u.created_at,
                    '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?(Z|[+-][0-9]{2}:[0-9]{2})?)?')
                THEN timezone('UTC', TRY_CAST(
                    CASE WHEN regexp_matches(u.created_at, '(Z|[+-][0-9]{2}:[0-9]{2})$') THEN u.created_at
                         WHEN length(u.created_at) = 10 THEN u.created_at || 'T00:00:00Z'
                         ELSE u.created_at || 'Z' END AS TIMESTAMPTZ))
           END AS created_at,
           coalesce(u.country, 'UNKNOWN') AS country,
           f.first_order_date
    FROM (SELECT user_id, min(created_at) AS first_order_date FROM latest GROUP BY user_id) f
    LEFT JOIN users u ON u.user_id = f.user_id
),
dim_product AS (
    SELECT s.sku,
           coalesce(p.name, 'Unknown Product') AS name,
           coalesce(p.category, 'UNKNOWN') AS category,
           CASE WHEN regexp_full_match(p.price, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
                THEN TRY_CAST(round(coalesce(TRY_CAST(p.price AS DECIMAL(38, 10)),
                                             TRY_CAST(TRY_CAST(p.price AS DOUBLE) AS DECIMAL(38, 10))), 2)
                              AS DECIMAL(12, 2))
                ELSE 0.00 END::DECIMAL(12, 2) AS price
    FROM (SELECT DISTINCT sku FROM fact) s
    LEFT JOIN products p ON p.sku = s.sku
)
