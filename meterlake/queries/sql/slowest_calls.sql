SELECT day, model, prompt_id, user_id, team, latency_ms, http_status,
    quantile_disc(latency_ms, 0.95) OVER (PARTITION BY day, model) AS p95_latency_ms,
    rank() OVER (PARTITION BY day, model ORDER BY latency_ms DESC) AS slow_rank
FROM {{silver_sessions}}
WHERE latency_ms IS NOT NULL
QUALIFY latency_ms >= p95_latency_ms
