WITH per_user AS (
    SELECT user_id, model, avg((http_status IS DISTINCT FROM 200)::INT) AS error_rate,
        avg(latency_ms) FILTER (http_status = 200) AS latency_ms,
        avg(total_cost_usd) FILTER (http_status = 200) AS cost_usd
    FROM {{silver_deduplicated}}
    GROUP BY ALL
), metrics AS (
    SELECT * FROM per_user UNPIVOT (value FOR metric IN (error_rate, latency_ms, cost_usd))
), pairs AS (
    SELECT a.model AS model_a, b.model AS model_b, metric, count(*) AS user_count,
        avg(a.value) AS mean_a, avg(b.value) AS mean_b,
        stddev_samp(a.value - b.value) / sqrt(count(*)) AS spread
    FROM metrics a JOIN metrics b USING (user_id, metric)
    WHERE a.model < b.model
    GROUP BY ALL
    HAVING count(*) >= 2
)
SELECT * EXCLUDE (spread), if(spread < 1e-9, 0, spread) AS std_error,
    CASE WHEN user_count >= 30 AND abs(mean_a - mean_b) > 1.96 * std_error
        THEN if(mean_a < mean_b, model_a, model_b) END AS better_model
FROM pairs
