WITH marked AS (
    SELECT user_id, model, event_ts, event_ts - INTERVAL 30 MINUTE
        > lag(event_ts) OVER (PARTITION BY user_id ORDER BY event_ts) AS after_gap
    FROM {{readable_prompts}}
), numbered AS (
    SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY user_id ORDER BY event_ts) AS visit_no
    FROM marked
)
SELECT user_id, min(event_ts) AS first_ts, max(event_ts) AS last_ts, count(*) AS prompts,
    count(DISTINCT model) AS model_count
FROM numbered
GROUP BY user_id, visit_no
