WITH loads AS (
    SELECT team, event_ts, count(*) OVER last_minute AS responses,
        sum(greatest(tokens_in, 0) + greatest(tokens_out, 0)) OVER last_minute AS tokens
    FROM {{readable_responses}}
    WINDOW last_minute AS (PARTITION BY team ORDER BY epoch_us(event_ts) RANGE 59999999 PRECEDING)
)
SELECT event_ts::DATE AS day, team, max(responses) AS peak_responses,
    max(tokens)::BIGINT AS peak_tokens,
    first(event_ts ORDER BY tokens DESC, event_ts) AS peak_tokens_at
FROM loads
GROUP BY ALL
