WITH valid AS (
    SELECT * FROM {{enriched_calls}}
    WHERE user_id IS NOT NULL AND team IS NOT NULL AND prompt IS NOT NULL
), prompts AS (
    SELECT *, started_at AS event_ts FROM valid
), responses AS (
    SELECT *, finished_at AS event_ts FROM valid
    WHERE finished_at IS NOT NULL AND latency_ms IS NOT NULL AND total_cost_usd IS NOT NULL
        AND http_status IS NOT NULL
), sessions AS {{paired_events}}
SELECT * FROM {{daily_figures}} ORDER BY day, model
