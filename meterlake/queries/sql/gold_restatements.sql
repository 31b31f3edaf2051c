WITH figures AS (
    SELECT is_old, day, model, count(*) AS requests,
        count(*) FILTER (http_status IS DISTINCT FROM 200) AS errors,
        quantile_disc(latency_ms, 0.95) AS p95, round(coalesce(sum(total_cost_usd), 0), 6) AS cost
    FROM (
        SELECT *, true AS is_old FROM {{sessions_before_last_week}}
        UNION ALL
        SELECT *, false FROM {{silver_sessions}}
    )
    WHERE day < DATE '2025-03-31'
    GROUP BY ALL
)
SELECT day, model,
    CASE WHEN o.requests IS NULL THEN 'added' WHEN n.requests IS NULL THEN 'removed' ELSE 'changed'
        END AS change_kind,
    o.requests AS old_requests, n.requests AS new_requests, o.errors AS old_errors,
    n.errors AS new_errors, o.p95 AS old_p95_ms, n.p95 AS new_p95_ms, o.cost AS old_cost_usd,
    n.cost AS new_cost_usd
FROM (SELECT * FROM figures WHERE is_old) o
FULL JOIN (SELECT * FROM figures WHERE NOT is_old) n USING (day, model)
WHERE (o.requests, o.errors, o.p95, o.cost) IS DISTINCT FROM (n.requests, n.errors, n.p95, n.cost)
