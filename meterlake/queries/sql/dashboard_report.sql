WITH figures AS (
    SELECT selection, coalesce(sum(requests), 0)::BIGINT AS total_requests,
        coalesce(sum(total_cost_usd), 0) AS total_cost_usd,
        trunc(avg(p95_latency_ms))::BIGINT AS mean_p95_ms, 100 * avg(error_rate) AS mean_error_pct
    FROM (VALUES ('all'), ('chosen'), ('none')) AS selections(selection)
    LEFT JOIN {{gold_model_daily}} ON selection = 'all'
        OR selection = 'chosen' AND model IN ('velmo-2.5', 'velmo-mini', 'isko-0.9')
    GROUP BY selection
)
SELECT *, round(total_cost_usd::DECIMAL(24, 6), 4)::DOUBLE AS cost_shown,
    round(mean_error_pct, 2) AS error_pct_shown
FROM figures
