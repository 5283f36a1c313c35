SELECT key_name, month, count(*) AS records,
       min(min(received_at)) OVER (PARTITION BY key_name) AS first_seen
FROM (
    SELECT DISTINCT doc_id, unnest(json_keys(j)) AS key_name, strftime(timezone('UTC', received_at), '%Y-%m') AS month,
           received_at
    FROM docs WHERE j IS NOT NULL
)
WHERE key_name NOT IN ('order_id', 'user_id', 'amount', 'currency', 'created_at', 'items', 'metadata')
GROUP BY key_name, month
