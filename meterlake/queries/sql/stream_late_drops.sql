WITH bronze_prompts AS (SELECT 'llm.prompts' AS topic, * FROM {{ingest_prompts}}),
bronze_responses AS {{ingest_responses}},
arrivals AS (
    SELECT e.*, event_ts::DATE AS day, (arrived_at - INTERVAL 6 HOUR)::DATE AS first_open_day,
        concat_ws('/', topic, partition_no, offset_no) AS message,
        CASE
            WHEN day IS NULL THEN 'unreadable'
            WHEN day < first_open_day THEN 'late'
            WHEN event_ts > arrived_at + INTERVAL 6 HOUR THEN 'early'
        END AS refused
    FROM {{timed_events}} e JOIN broker_messages USING (topic, partition_no, offset_no)
), pairs AS (
    SELECT p.message AS prompt, r.message AS response, p.model
    FROM arrivals p JOIN arrivals r USING (prompt_id)
    WHERE p.kind = 'prompts' AND r.kind = 'responses' AND coalesce(p.refused, r.refused) IS NULL
        AND abs(p.day - r.day) <= 1
        AND greatest(p.first_open_day, r.first_open_day) <= least(p.day, r.day)
), fates AS (
    SELECT *, CASE
        WHEN refused IS NOT NULL THEN refused
        WHEN day >= (SELECT max(first_open_day) FROM arrivals) THEN 'pending'
        WHEN kind = 'prompts' OR message IN (SELECT response FROM pairs) THEN 'published'
        WHEN EXISTS (
            SELECT 1 FROM arrivals p
            WHERE p.kind = 'prompts' AND p.refused IS NULL
                AND p.prompt_id = e.prompt_id AND p.day = e.day - 1
        ) THEN 'prompt_closed'
        ELSE 'no_prompt'
    END AS fate
    FROM arrivals e
), sessions AS (
    SELECT day, pairs.model, latency_ms, total_cost_usd, http_status
    FROM fates JOIN pairs ON response = message
    WHERE fate = 'published'
    UNION ALL
    SELECT day, model, NULL, NULL, NULL
    FROM fates
    WHERE fate = 'published' AND kind = 'prompts' AND message NOT IN (SELECT prompt FROM pairs)
), counts AS (
    SELECT day, model,
        count(*) FILTER (fate = 'published') AS published_events,
        count(*) FILTER (fate = 'pending') AS pending_events,
        count(*) FILTER (fate = 'late') AS late_events,
        count(*) FILTER (fate = 'early') AS early_events,
        count(*) FILTER (fate = 'unreadable') AS unreadable_events,
        count(*) FILTER (fate = 'prompt_closed') AS prompt_closed_events,
        count(*) FILTER (fate = 'no_prompt') AS no_prompt_events,
        coalesce(sum(total_cost_usd) FILTER (fate = 'pending'), 0) AS pending_usd,
        coalesce(sum(total_cost_usd) FILTER (fate NOT IN ('pending', 'published')), 0)
            AS diverted_usd
    FROM (
        SELECT day, model, fate, total_cost_usd FROM fates
        UNION ALL
        SELECT day, model, NULL, NULL FROM sessions
    )
    GROUP BY ALL
)
SELECT * FROM {{daily_figures}} RIGHT JOIN counts USING (day, model)
