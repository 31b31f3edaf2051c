WITH windowed AS (
    SELECT *, time_bucket(INTERVAL 15 MINUTE, event_ts) - to_minutes(unnest([0, 15, 30, 45]))
        AS window_start
    FROM {{readable_responses}}
)
SELECT window_start, model, count(*) AS responses, count(*) FILTER (http_status != 200) AS errors,
    errors / responses AS error_rate, max(latency_ms) AS max_latency_ms,
    errors >= 3 AND 3 * errors >= responses AS alert
FROM windowed
GROUP BY window_start, model
