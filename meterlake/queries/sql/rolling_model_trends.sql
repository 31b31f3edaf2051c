WITH sessions AS {{silver_sessions}}
SELECT g.day, g.model, count(DISTINCT s.day)::INT AS active_days, count(*) AS requests_7d,
    coalesce(sum(total_cost_usd), 0) AS cost_7d,
    avg((http_status IS DISTINCT FROM 200)::INT) AS error_rate_7d,
    quantile_disc(latency_ms, 0.95) AS p95_7d_ms
FROM (SELECT DISTINCT day, model FROM sessions) g
JOIN sessions s ON s.model = g.model AND s.day BETWEEN g.day - 6 AND g.day
GROUP BY g.day, g.model
