WITH used AS (
    SELECT user_id, event_ts, event_ts::DATE AS day,
        sum(greatest(tokens_in, 0) + greatest(tokens_out, 0)) OVER (
            PARTITION BY user_id, event_ts::DATE ORDER BY event_ts
        ) AS so_far
    FROM {{readable_responses}}
)
SELECT user_id, day, max(so_far)::BIGINT AS tokens, count(*) AS responses,
    min(event_ts) FILTER (so_far > 2000) AS exceeded_at
FROM used
GROUP BY user_id, day
HAVING tokens > 2000
