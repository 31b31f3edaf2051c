-- Each required field of each decoded message: its value as text, and the reason if it fails.
WITH required AS (
    SELECT kind, unnest(fields) AS field, wanted
    FROM (VALUES
        ('prompts', ['event_type', 'ts', 'prompt_id', 'user_id', 'team', 'model'], 'string'),
        ('prompts', ['prompt', 'prompt_hash'], 'string'),
        ('responses', ['event_type', 'ts', 'prompt_id', 'user_id', 'team', 'model'], 'string'),
        ('responses', ['latency_ms', 'tokens_in', 'tokens_out', 'http_status'], 'integer'),
        ('responses', ['total_cost_usd'], 'float'),
        ('responses', ['flags'], 'object')
    ) AS listed(kind, fields, wanted)
), found AS (
    SELECT topic, partition_no, offset_no, kind, d.arrived_at, payload, field, wanted, type,
        CASE WHEN type = 'BOOLEAN' THEN if(value::TEXT = 'true', '1', '0') ELSE value ->> '$' END
            AS content
    FROM {{decoded_messages}} d
    JOIN required USING (kind)
    LEFT JOIN {{message_members}} m USING (topic, partition_no, offset_no, kind, field)
    WHERE outcome = 'ok'
)
SELECT *, CASE
    WHEN type IS NULL THEN if(field = 'prompt', NULL, 'missing')
    WHEN type = 'NULL' THEN 'null_value'
    WHEN NOT CASE wanted
        WHEN 'string' THEN type = 'VARCHAR'
        WHEN 'object' THEN type = 'OBJECT'
        WHEN 'float' THEN regexp_full_match(content, '-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?')
        ELSE try_cast(content AS BIGINT) IS NOT NULL AND if(
            type = 'VARCHAR',
            regexp_full_match(content, '[+-]?\d+'),
            try_cast(content AS DOUBLE) % 1 = 0
        )
    END THEN 'wrong_type'
    WHEN field = 'event_type' AND NOT contains(content, rtrim(kind, 's')) THEN 'pattern'
END AS reason
FROM found
