WITH models AS (
    SELECT team, day, model, coalesce(sum(total_cost_usd), 0) AS cost
    FROM {{silver_sessions}}
    GROUP BY ALL
), days AS (
    SELECT team, day, sum(cost)::DECIMAL(24, 6) AS usd,
        first(model ORDER BY round(cost, 6) DESC, model) AS top_model
    FROM models
    GROUP BY ALL
), compared AS (
    SELECT d.team, d.day, d.usd, d.top_model, quantile_disc(earlier.usd, 0.5) AS baseline
    FROM days d JOIN days earlier ON earlier.team = d.team AND d.day - earlier.day BETWEEN 1 AND 7
    GROUP BY ALL
    HAVING count(*) >= 4
)
SELECT team, day, usd::DOUBLE AS cost_usd, baseline::DOUBLE AS baseline_usd,
    usd::DOUBLE / baseline::DOUBLE AS ratio, top_model
FROM compared
WHERE baseline > 0 AND usd > 3 * baseline
