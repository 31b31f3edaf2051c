WITH sessions AS (
    SELECT *, date_trunc('week', day)::DATE AS week_start FROM {{silver_sessions}}
), weeks AS (
    SELECT model, week_start, count(*) AS calls,
        sum(greatest(tokens_in, 0) + greatest(tokens_out, 0))::BIGINT AS tokens,
        coalesce(sum(total_cost_usd), 0) AS cost_usd
    FROM sessions
    WHERE response_ts IS NOT NULL
    GROUP BY ALL
), effects AS (
    SELECT model, week_start, coalesce(w.calls, 0) AS calls, coalesce(w.tokens, 0) AS tokens,
        coalesce(w.cost_usd, 0) AS cost_usd,
        coalesce(w.cost_usd, 0) - coalesce(b.cost_usd, 0) AS change_usd,
        coalesce((w.calls - b.calls) * b.cost_usd / b.calls, change_usd) AS volume_effect_usd,
        coalesce(
            w.calls * (w.tokens / w.calls - b.tokens / b.calls) * b.cost_usd / nullif(b.tokens, 0),
            0
        ) AS length_effect_usd
    FROM weeks w
    FULL JOIN (SELECT * REPLACE (week_start + 7 AS week_start) FROM weeks) b
        USING (model, week_start)
)
SELECT *, change_usd - volume_effect_usd - length_effect_usd AS price_effect_usd
FROM effects
WHERE week_start <= (SELECT max(week_start) FROM sessions)
