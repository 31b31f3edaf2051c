SELECT model,
    list_max([1::BIGINT << k FOR k IN range(63) IF (1::BIGINT << k) <= tokens_out]) AS bucket_from,
    count(*) AS responses, quantile_disc(latency_ms, 0.5) AS p50_ms,
    quantile_disc(latency_ms, 0.95) AS p95_ms,
    1000 * sum(tokens_out) / sum(latency_ms) AS tokens_per_second
FROM bronze_responses
WHERE http_status = 200 AND tokens_out >= 1 AND latency_ms >= 1
GROUP BY model, bucket_from
