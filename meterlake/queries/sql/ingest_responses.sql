WITH accepted AS (
    SELECT * FROM {{accepted_messages}} WHERE kind = 'responses'
), verdicts AS (
    SELECT topic, partition_no, offset_no,
        bool_or(value::TEXT = 'true') FILTER (field = 'toxicity') AS toxicity,
        bool_or(value::TEXT = 'true') FILTER (field = 'prompt_injection') AS prompt_injection,
        bool_or(value::TEXT = 'true') FILTER (field = 'pii_leak') AS pii_leak
    FROM {{flag_members}}
    WHERE type = 'BOOLEAN'
    GROUP BY ALL
)
SELECT topic, partition_no, offset_no, event['event_type'] AS event_type, event['ts'] AS ts,
    event['prompt_id'] AS prompt_id, event['user_id'] AS user_id, event['team'] AS team,
    event['model'] AS model, try_cast(event['latency_ms'] AS BIGINT) AS latency_ms,
    try_cast(event['tokens_in'] AS BIGINT) AS tokens_in,
    try_cast(event['tokens_out'] AS BIGINT) AS tokens_out,
    try_cast(event['total_cost_usd'] AS DOUBLE) AS total_cost_usd,
    try_cast(event['http_status'] AS BIGINT) AS http_status,
    toxicity, prompt_injection, pii_leak, extra_keys, arrival_date, arrival_hour
FROM accepted LEFT JOIN verdicts USING (topic, partition_no, offset_no)
