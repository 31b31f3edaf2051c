WITH verdicts AS (
    SELECT event_ts::DATE AS day, model, user_id,
        unnest(['toxicity', 'prompt_injection', 'pii_leak']) AS flag,
        unnest([flags.toxicity, flags.prompt_injection, flags.pii_leak]) AS verdict
    FROM {{readable_responses}}
)
SELECT day, model, flag, count(verdict) AS reported, count(*) FILTER (verdict) AS raised,
    avg(verdict::INT) AS raised_rate, count(DISTINCT user_id) FILTER (verdict) AS raised_users
FROM verdicts
GROUP BY ALL
