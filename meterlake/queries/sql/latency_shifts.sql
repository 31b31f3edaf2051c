WITH answered AS (
    SELECT * FROM {{silver_sessions}} WHERE latency_ms IS NOT NULL
), compared AS (
    SELECT g.day, g.model, latency_ms, s.day = g.day AS own
    FROM (SELECT DISTINCT day, model FROM answered) g
    JOIN answered s ON s.model = g.model AND s.day BETWEEN g.day - 6 AND g.day
), counted AS (
    SELECT day, model,
        count(*) FILTER (own) OVER whole AS calls,
        count(*) FILTER (NOT own) OVER whole AS earlier_calls,
        count(*) FILTER (own) OVER up_to AS faster,
        count(*) FILTER (NOT own) OVER up_to AS earlier_faster
    FROM compared
    WINDOW whole AS (PARTITION BY day, model),
        up_to AS (PARTITION BY day, model ORDER BY latency_ms)
)
SELECT day, model, calls, earlier_calls,
    max(abs(faster / calls - earlier_faster / earlier_calls)) AS distance,
    distance > 1.949 * sqrt((calls + earlier_calls) / (calls * earlier_calls)) AS shifted
FROM counted
WHERE earlier_calls > 0
GROUP BY day, model, calls, earlier_calls
