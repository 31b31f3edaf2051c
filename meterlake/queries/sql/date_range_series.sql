WITH gold AS (
    SELECT * FROM {{gold_model_daily}} WHERE day BETWEEN DATE '2025-03-17' AND DATE '2025-04-06'
), grid AS (
    SELECT DATE '2025-03-17' + unnest(range(21))::INT AS day, model
    FROM (SELECT DISTINCT model FROM gold)
), filled AS (
    SELECT day, model, coalesce(requests, 0) AS requests, p95_latency_ms,
        coalesce(total_cost_usd, 0) AS total_cost_usd, error_rate
    FROM grid LEFT JOIN gold USING (day, model)
)
SELECT *, requests - lag(requests) OVER so_far AS requests_change,
    sum(total_cost_usd) OVER so_far AS running_cost_usd
FROM filled
WINDOW so_far AS (PARTITION BY model ORDER BY day)
