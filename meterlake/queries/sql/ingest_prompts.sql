SELECT partition_no, offset_no, event['event_type'] AS event_type, event['ts'] AS ts,
    event['prompt_id'] AS prompt_id, event['user_id'] AS user_id, event['team'] AS team,
    event['model'] AS model, redacted AS prompt, event['prompt_hash'] AS prompt_hash,
    extra_keys, arrival_date, arrival_hour
FROM (
    WITH unredacted AS (SELECT *, event['prompt'] AS prompt FROM {{accepted_messages}})
    SELECT * FROM {{redacted_texts}}
)
WHERE kind = 'prompts'
