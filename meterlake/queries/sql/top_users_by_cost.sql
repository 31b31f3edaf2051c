WITH users AS (
    SELECT team, user_id, count(*) AS requests, coalesce(sum(total_cost_usd), 0) AS cost
    FROM {{silver_sessions}}
    GROUP BY ALL
)
SELECT team, user_id,
    (row_number() OVER (PARTITION BY team ORDER BY round(cost, 6) DESC, user_id))::INT AS cost_rank,
    requests, round(cost, 6) AS cost_usd,
    round(cost, 6) / nullif(round(sum(cost) OVER (PARTITION BY team), 6), 0) AS team_share
FROM users
QUALIFY cost_rank <= 10
