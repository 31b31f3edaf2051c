SELECT source, model, count(*) AS gold_rows, count(DISTINCT day) AS day_count,
    min(day) AS first_day, max(day) AS last_day, sum(requests)::BIGINT AS requests,
    sum(total_cost_usd) AS total_cost_usd
FROM (
    SELECT 'snapshot' AS source, * FROM {{snapshot_rows}}
    UNION ALL
    SELECT 'live', * FROM {{gold_model_daily}}
)
GROUP BY source, model
