WITH flights AS (
    SELECT DISTINCT prompt_id, model, started_at, finished_at
    FROM call_log WHERE finished_at > started_at
), loads AS (
    SELECT c.prompt_id, c.model, c.started_at, count(*) AS in_flight
    FROM flights c
    JOIN flights o ON o.model = c.model AND o.started_at <= c.started_at
        AND c.started_at < o.finished_at
    GROUP BY ALL
)
SELECT started_at::DATE AS day, model, count(*) AS calls, max(in_flight) AS peak_calls,
    first(started_at ORDER BY in_flight DESC, started_at) AS peak_at
FROM loads
GROUP BY ALL
