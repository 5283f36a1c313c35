SELECT field,
       count(*) AS objects,
       count(*) FILTER (WHERE kind IS NULL) AS absent,
       count(*) FILTER (WHERE kind = 'NULL') AS null_value,
       count(*) FILTER (WHERE (kind = 'VARCHAR' AND text = '') OR (kind = 'ARRAY' AND text = '[]')) AS empty,
       count(*) FILTER (WHERE kind IS NOT NULL AND kind <> 'NULL' AND kind_class <> expected) AS other_kind
FROM (
    SELECT f.field, f.expected, json_type(d.j, '$.' || f.field) AS kind,
           json_extract_string(d.j, '$.' || f.field) AS text,
           CASE WHEN json_type(d.j, '$.' || f.field) IN ('VARCHAR') THEN 'string'
                WHEN json_type(d.j, '$.' || f.field) IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT') THEN 'number'
                WHEN json_type(d.j, '$.' || f.field) = 'ARRAY' THEN 'array'
                WHEN json_type(d.j, '$.' || f.field) = 'OBJECT' THEN 'object'
                WHEN json_type(d.j, '$.' || f.field) = 'BOOLEAN' THEN 'boolean' END AS kind_class
    FROM docs d,
         (VALUES ('order_id', 'string'), ('user_id', 'string'), ('amount', 'number'), ('currency', 'string'),
                 ('created_at', 'string'), ('items', 'array'), ('metadata', 'object')) AS f(field, expected)
    WHERE d.j IS NOT NULL
)
GROUP BY field
