SELECT day, model, sum(total_cost_usd) AS total_cost_usd
FROM {{snapshot_rows}}
GROUP BY day, model
ORDER BY day, model
