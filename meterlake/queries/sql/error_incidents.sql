WITH placed AS (
    SELECT model, user_id, date_trunc('hour', coalesce(response_ts, prompt_ts)) AS hour_start,
        http_status IS DISTINCT FROM 200 AS failed
    FROM {{silver_sessions}}
), bad AS (
    SELECT model, hour_start, hour_start - to_hours(
        row_number() OVER (PARTITION BY model ORDER BY hour_start)
    ) AS run
    FROM placed
    GROUP BY model, hour_start
    HAVING count(*) FILTER (failed) >= 3 AND 3 * count(*) FILTER (failed) >= count(*)
)
SELECT model, min(hour_start) AS started_at, max(hour_start) + INTERVAL 1 HOUR AS ended_at,
    count(*) AS requests, count(*) FILTER (failed) AS errors,
    count(DISTINCT user_id) FILTER (failed) AS affected_users
FROM placed JOIN bad USING (model, hour_start)
GROUP BY model, run
