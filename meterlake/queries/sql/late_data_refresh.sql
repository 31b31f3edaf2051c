SELECT day, count(*) AS silver_rows, count(*) - count(response_ts) AS unanswered,
    count(DISTINCT model) AS gold_rows, count(*) AS requests,
    coalesce(sum(total_cost_usd), 0) AS total_cost_usd
FROM {{silver_sessions}}
GROUP BY day
