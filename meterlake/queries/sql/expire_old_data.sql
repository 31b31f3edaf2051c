WITH events AS {{timed_events}},
first_load AS (SELECT * FROM events WHERE arrival_date < DATE '2025-03-31'),
expired AS (
    SELECT prompt_id FROM first_load GROUP BY ALL
    HAVING max(greatest(arrival_date, event_ts::DATE)) < DATE '2025-03-17'
), bronze AS (
    SELECT * FROM events
    WHERE arrival_date >= DATE '2025-03-31' OR prompt_id NOT IN (SELECT prompt_id FROM expired)
), frozen AS (
    WITH prompts AS (SELECT * FROM first_load WHERE kind = 'prompts' AND event_ts IS NOT NULL),
    responses AS (SELECT * FROM first_load WHERE kind = 'responses' AND event_ts IS NOT NULL)
    SELECT * FROM {{paired_events}} WHERE day < DATE '2025-03-17'
), silver AS (
    WITH prompts AS (SELECT * FROM bronze WHERE kind = 'prompts' AND event_ts IS NOT NULL),
    responses AS (SELECT * FROM bronze WHERE kind = 'responses' AND event_ts IS NOT NULL)
    SELECT * FROM {{paired_events}} WHERE day >= DATE '2025-03-17'
), sessions AS (SELECT * FROM frozen UNION ALL SELECT * FROM silver),
layers AS (
    SELECT kind AS layer, arrival_date AS day, NULL AS requests, total_cost_usd FROM bronze
    UNION ALL SELECT 'silver', day, NULL, total_cost_usd FROM silver
    UNION ALL SELECT 'gold', day, requests, total_cost_usd FROM {{daily_figures}}
)
SELECT layer, day, count(*) AS row_count, sum(requests)::BIGINT AS requests,
    coalesce(sum(total_cost_usd), 0) AS cost_usd
FROM layers
GROUP BY ALL
