WITH RECURSIVE calls AS (
    SELECT prompt_id, min(parent_prompt_id) AS parent, coalesce((
        SELECT sum(total_cost_usd) FROM bronze_responses r WHERE r.prompt_id = p.prompt_id
    ), 0) AS own_cost_usd
    FROM bronze_prompts p
    GROUP BY prompt_id
), placed AS (
    SELECT prompt_id, prompt_id AS root_id, 0 AS depth
    FROM calls
    WHERE parent IS NULL OR parent NOT IN (SELECT prompt_id FROM calls)
    UNION ALL
    SELECT calls.prompt_id, root_id, depth + 1
    FROM placed JOIN calls ON calls.parent = placed.prompt_id
)
SELECT prompt_id, root_id, depth, own_cost_usd,
    if(root_id IS NULL, NULL, count(*) OVER (PARTITION BY root_id)) AS tree_calls,
    if(root_id IS NULL, NULL, sum(own_cost_usd) OVER (PARTITION BY root_id)) AS tree_cost_usd
FROM calls LEFT JOIN placed USING (prompt_id)
