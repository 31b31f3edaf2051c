SELECT DISTINCT ON (c.prompt_id) c.prompt_id, c.model, c.http_status, r.prompt_id AS retry_id,
    r.model AS retry_model, (epoch_us(r.started_at) - epoch_us(c.started_at)) // 1000 AS wait_ms,
    r.http_status IS NOT DISTINCT FROM 200 AS recovered
FROM call_log c
LEFT JOIN call_log r ON r.user_id = c.user_id AND r.prompt = c.prompt
    AND r.started_at > c.started_at AND r.started_at <= c.started_at + INTERVAL 5 MINUTE
WHERE c.http_status IS DISTINCT FROM 200
ORDER BY c.prompt_id, r.started_at, r.prompt_id
