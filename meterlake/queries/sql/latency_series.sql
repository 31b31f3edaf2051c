SELECT day, model, avg(p95_latency_ms) AS p95_latency_ms
FROM {{snapshot_rows}}
GROUP BY day, model
ORDER BY day, model
