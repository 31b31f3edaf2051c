SELECT date_trunc('hour', coalesce(response_ts, prompt_ts)) AS hour_start, model,
    count(*) AS requests,
    count(*) FILTER (http_status = 200) AS succeeded,
    count(*) FILTER (http_status = 429) AS throttled,
    count(*) FILTER (http_status BETWEEN 500 AND 599) AS server_errors,
    count(*) FILTER (http_status IS NULL) AS unanswered,
    count(*) FILTER (http_status NOT IN (200, 429) AND http_status NOT BETWEEN 500 AND 599)
        AS other_errors,
    quantile_disc(latency_ms, 0.5) AS p50_ms, quantile_disc(latency_ms, 0.95) AS p95_ms,
    quantile_disc(latency_ms, 0.99) AS p99_ms
FROM {{silver_sessions}}
GROUP BY ALL
