WITH prices AS (
    SELECT model, started_at::DATE AS price_day, price_per_1k
    FROM (SELECT DISTINCT * FROM call_log)
    WHERE price_per_1k IS NOT NULL
    GROUP BY model, price_day, price_per_1k
    QUALIFY row_number() OVER (
        PARTITION BY model, price_day ORDER BY count(*) DESC, price_per_1k DESC
    ) = 1
), responses AS (
    SELECT *, event_ts::DATE AS day FROM {{timed_events}} WHERE kind = 'responses'
), priced AS (
    SELECT r.*, price_day, price_per_1k,
        round((tokens_in::DECIMAL(25, 0) + tokens_out) * price_per_1k * 0.001, 5) AS expected
    FROM responses r ASOF LEFT JOIN prices p ON r.model = p.model AND r.day >= p.price_day
)
SELECT prompt_id, model, day, total_cost_usd, price_day, price_per_1k::DOUBLE AS list_price,
    expected::DOUBLE AS expected_usd,
    CASE
        WHEN price_per_1k IS NULL THEN 'no_price'
        WHEN total_cost_usd IS NULL THEN 'no_charge'
        WHEN abs(total_cost_usd::DECIMAL(30, 5) - expected) <= 0.00001 THEN 'ok'
        WHEN total_cost_usd > expected THEN 'over'
        ELSE 'under'
    END AS verdict
FROM priced
