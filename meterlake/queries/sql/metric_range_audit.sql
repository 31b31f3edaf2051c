SELECT arrival_date, model, count(*) AS responses,
    count(*) FILTER (latency_ms < 0) AS negative_latency,
    count(*) FILTER (latency_ms > 600000) AS long_latency,
    count(*) FILTER (least(tokens_in, tokens_out) < 0) AS negative_tokens,
    count(*) FILTER (total_cost_usd < 0) AS negative_cost,
    count(*) - count(total_cost_usd) AS missing_cost,
    count(*) FILTER (http_status < 100 OR http_status > 599) AS bad_status
FROM bronze_responses
GROUP BY ALL
