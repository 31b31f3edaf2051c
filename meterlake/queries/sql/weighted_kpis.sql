WITH truth AS (
    SELECT if(grouping(model) = 1, 'all', 'model') AS scope, model, count(*) AS requests,
        quantile_disc(latency_ms, 0.95) AS true_p95_ms,
        100 * avg((http_status IS DISTINCT FROM 200)::INT) AS weighted_error_pct
    FROM {{silver_sessions}}
    GROUP BY ROLLUP (model)
), means AS (
    SELECT model, trunc(avg(p95_latency_ms))::BIGINT AS mean_p95_ms,
        100 * avg(error_rate) AS mean_error_pct
    FROM {{gold_model_daily}}
    GROUP BY ROLLUP (model)
)
SELECT truth.*, mean_p95_ms, mean_error_pct
FROM truth LEFT JOIN means ON truth.model IS NOT DISTINCT FROM means.model
