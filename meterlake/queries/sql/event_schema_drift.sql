SELECT kind, location, field,
    CASE WHEN type IN ('BOOLEAN', 'OBJECT', 'ARRAY') THEN lower(type)
        WHEN type = 'VARCHAR' THEN 'string'
        WHEN type = 'NULL' THEN 'null_value'
        ELSE 'number' END AS json_type,
    count(*) AS messages, min(arrived_at) AS first_seen, max(arrived_at) AS last_seen
FROM (
    SELECT 'top' AS location, * FROM {{message_members}}
    UNION ALL
    SELECT 'flags', * FROM {{flag_members}}
)
GROUP BY ALL
