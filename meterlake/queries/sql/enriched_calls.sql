WITH measured AS (
    SELECT *, left(sha256(prompt), 16) AS prompt_hash,
        len(regexp_extract_all(prompt, '[^\t-\r\x1c-\x1f\x{85}\p{Z}]+')) * 13 // 10 AS tokens_in
    FROM call_log
)
SELECT *, round((tokens_in + tokens_out) * price_per_1k * 0.001, 5)::DOUBLE AS total_cost_usd
FROM measured
