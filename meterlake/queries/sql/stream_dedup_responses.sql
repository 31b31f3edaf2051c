SELECT DISTINCT prompt_id, ts, user_id, team, model, latency_ms, tokens_in, tokens_out,
    total_cost_usd, http_status
FROM bronze_responses
