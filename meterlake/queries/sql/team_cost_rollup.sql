SELECT CASE grouping(month_start, team, model)
        WHEN 0 THEN 'model' WHEN 1 THEN 'team' WHEN 3 THEN 'month' ELSE 'total' END AS grain,
    month_start, team, model, count(*) AS requests, count(DISTINCT user_id) AS user_count,
    coalesce(sum(tokens_in), 0)::BIGINT AS tokens_in,
    coalesce(sum(tokens_out), 0)::BIGINT AS tokens_out,
    coalesce(sum(total_cost_usd), 0) AS total_cost_usd
FROM (SELECT *, date_trunc('month', day)::DATE AS month_start FROM {{silver_sessions}})
GROUP BY ROLLUP (month_start, team, model)
HAVING count(*) > 0
