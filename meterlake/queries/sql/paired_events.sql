-- The sessions of the tables "prompts" and "responses", which the enclosing query names.
SELECT p.prompt_id, p.user_id, p.team, p.model, p.event_ts AS prompt_ts, r.event_ts AS response_ts,
    r.latency_ms, r.tokens_in, r.tokens_out, r.total_cost_usd, r.http_status,
    coalesce(r.event_ts, p.event_ts)::DATE AS day
FROM prompts p
LEFT JOIN responses r ON p.prompt_id = r.prompt_id
