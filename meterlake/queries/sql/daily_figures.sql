-- The Gold of the table "sessions", which the enclosing query names.
SELECT day, model, count(*) AS requests,
    (list(latency_ms ORDER BY latency_ms NULLS LAST))[(count(latency_ms) * 95 + 99) // 100]
        AS p95_latency_ms,
    coalesce(sum(total_cost_usd), 0) AS total_cost_usd,
    count(*) FILTER (http_status IS DISTINCT FROM 200) / count(*) AS error_rate
FROM sessions
GROUP BY day, model
