WITH affected AS (
    SELECT day
    FROM (SELECT * FROM {{silver_sessions}} UNION ALL SELECT * FROM {{sessions_before_last_week}})
    WHERE prompt_id IN (
        SELECT prompt_id FROM {{timed_events}}
        WHERE event_ts IS NOT NULL AND arrival_date >= DATE '2025-03-31'
    )
)
SELECT *, day IN (SELECT day FROM affected) AS rewritten FROM {{gold_model_daily}}
