WITH content AS (
    SELECT * EXCLUDE (arrival_date, arrival_hour), count(*) AS copies
    FROM {{timed_events}}
    WHERE event_ts IS NOT NULL
    GROUP BY ALL
)
SELECT prompt_id,
    sum(if(kind = 'prompts', copies, 0))::BIGINT AS prompt_rows,
    sum(if(kind = 'responses', copies, 0))::BIGINT AS response_rows,
    count(*) FILTER (kind = 'prompts') AS distinct_prompts,
    count(*) FILTER (kind = 'responses') AS distinct_responses,
    prompt_rows * greatest(response_rows, 1) AS session_rows
FROM content
GROUP BY prompt_id
HAVING prompt_rows > 1 OR response_rows > 1
