WITH counted AS (
    SELECT kind, count(*) AS row_count, date_diff(
        'hour', date_trunc('hour', event_ts), arrival_date + to_hours(try_cast(arrival_hour AS INT))
    ) AS hours_late
    FROM {{timed_events}}
    WHERE event_ts IS NOT NULL AND regexp_full_match(arrival_hour, '[01]\d|2[0-3]')
    GROUP BY ALL
)
SELECT kind, hours_late, row_count,
    sum(row_count) OVER (PARTITION BY kind ORDER BY hours_late)
        / sum(row_count) OVER (PARTITION BY kind) AS share_arrived
FROM counted
