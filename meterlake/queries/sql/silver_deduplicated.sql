WITH prompts AS (
    SELECT DISTINCT ON (prompt_id) * FROM {{readable_prompts}}
    ORDER BY prompt_id, event_ts, user_id, team, model
), responses AS (
    SELECT DISTINCT ON (prompt_id) * FROM {{readable_responses}}
    ORDER BY prompt_id, event_ts DESC, http_status, latency_ms, tokens_in, tokens_out,
        total_cost_usd NULLS LAST
)
SELECT * FROM {{paired_events}}
