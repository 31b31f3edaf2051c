SELECT day, model,
    count(*) FILTER (NOT once) AS requests,
    count(*) FILTER (NOT once AND http_status IS DISTINCT FROM 200) AS errors,
    coalesce(sum(total_cost_usd) FILTER (NOT once), 0) AS cost_usd,
    count(*) FILTER (once) AS unique_requests,
    count(*) FILTER (once AND http_status IS DISTINCT FROM 200) AS unique_errors,
    coalesce(sum(total_cost_usd) FILTER (once), 0) AS unique_cost_usd
FROM (
    SELECT *, false AS once FROM {{silver_sessions}}
    UNION ALL
    SELECT *, true FROM {{silver_deduplicated}}
)
GROUP BY day, model
