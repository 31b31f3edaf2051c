WITH timed AS {{timed_events}},
marked AS (
    SELECT kind = 'prompts' AS is_prompt, event_ts IS NULL AS lost, total_cost_usd AS cost, (
        SELECT count(*) FROM timed other
        WHERE other.prompt_id = e.prompt_id AND other.kind != e.kind AND other.event_ts IS NOT NULL
    ) AS partners
    FROM timed e
), gold AS {{gold_model_daily}}
SELECT count(*) FILTER (is_prompt) AS prompt_rows,
    count(*) FILTER (NOT is_prompt) AS response_rows,
    count(*) FILTER (is_prompt AND lost) AS unreadable_prompts,
    count(*) FILTER (NOT is_prompt AND lost) AS unreadable_responses,
    count(*) FILTER (is_prompt AND NOT lost AND partners = 0) AS unanswered,
    count(*) FILTER (NOT is_prompt AND NOT lost AND partners = 0) AS orphans,
    coalesce(sum(partners) FILTER (is_prompt AND NOT lost), 0)::BIGINT AS pairs,
    (SELECT coalesce(sum(requests), 0)::BIGINT FROM gold) AS gold_requests,
    coalesce(sum(cost), 0) AS bronze_cost,
    coalesce(sum(cost) FILTER (lost OR partners = 0), 0) AS dropped_cost,
    coalesce(sum(cost * (partners - 1)) FILTER (NOT lost AND partners > 0), 0) AS repeated_cost,
    (SELECT coalesce(sum(total_cost_usd), 0) FROM gold) AS gold_cost
FROM marked
