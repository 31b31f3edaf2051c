WITH loads AS (
    SELECT prompt_id, max(CASE
        WHEN arrival_date < DATE '2025-03-24' THEN 1
        WHEN arrival_date < DATE '2025-03-31' THEN 2
        ELSE 3 END) AS load_no
    FROM {{timed_events}}
    WHERE event_ts IS NOT NULL
    GROUP BY prompt_id
)
SELECT * FROM {{silver_sessions}} JOIN loads USING (prompt_id)
