, delivered AS (
    SELECT user_id, delivered_at, row_id,
           coalesce(CASE WHEN email NOT IN (SELECT token FROM missing_tokens) THEN email END, 'unknown@example.com') AS email,
           CASE WHEN regexp_full_match(created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?(Z|[+-][0-9]{2}:[0-9]{2})?)?')
                THEN timezone('UTC', TRY_CAST(
                    CASE WHEN regexp_matches(created_at, '(Z|[+-][0-9]{2}:[0-9]{2})$') THEN created_at
                         WHEN length(created_at) = 10 THEN created_at || 'T00:00:00Z'
                         ELSE created_at || 'Z' END AS TIMESTAMPTZ))
           END AS created_at,
           coalesce(CASE WHEN country NOT IN (SELECT token FROM missing_tokens) THEN country END, 'UNKNOWN') AS country
    FROM user_deliveries
    QUALIFY row_number() OVER (PARTITION BY user_id, delivered_at ORDER BY row_id DESC) = 1
),
version AS (
    SELECT *, lead(delivered_at) OVER (PARTITION BY user_id ORDER BY delivered_at) AS valid_to FROM (
        SELECT * FROM delivered
        WINDOW w AS (PARTITION BY user_id ORDER BY delivered_at)
        QUALIFY lag(delivered_at) OVER w IS NULL OR lag(email) OVER w <> email OR lag(country) OVER w <> country
             OR lag(created_at) OVER w IS DISTINCT FROM created_at)
)
SELECT user_id, email, created_at, country, delivered_at AS valid_from, valid_to, valid_to IS NULL AS is_current FROM version
