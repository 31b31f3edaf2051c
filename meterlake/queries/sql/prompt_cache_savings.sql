WITH marked AS (
    SELECT model, prompt_hash, coalesce(total_cost_usd, 0) AS cost,
        started_at - INTERVAL 24 HOUR <= lag(started_at) OVER (
            PARTITION BY model, prompt_hash ORDER BY started_at, prompt_id
        ) AS hit
    FROM (SELECT DISTINCT * FROM {{enriched_calls}})
    WHERE http_status = 200 AND prompt IS NOT NULL
)
SELECT model, count(*) AS calls, count(DISTINCT prompt_hash) AS distinct_prompts,
    count(*) FILTER (hit) AS hits, sum(cost) AS cost_usd, sum(if(hit, cost, 0)) AS saved_usd
FROM marked
GROUP BY model
