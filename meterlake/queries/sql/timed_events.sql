-- Both kinds of Bronze event, with event_ts null where ts is unreadable.
WITH stacked AS (
    SELECT 'prompts' AS kind, * FROM bronze_prompts
    UNION ALL BY NAME
    SELECT 'responses' AS kind, * FROM bronze_responses
), split AS (
    SELECT *, regexp_extract(
        ts,
        '^(\d{4}-\d\d-\d\d)[T ](\d\d):(\d\d):(\d\d)(?:\.(\d{1,9}))?(?:Z|([+-])(\d\d):([0-5]\d))?$',
        ['date', 'hh', 'mm', 'ss', 'fraction', 'sign', 'zone_hh', 'zone_mm']
    ) AS t
    FROM stacked
), numbered AS (
    SELECT * EXCLUDE (t),
        CASE WHEN t.date >= '0001' AND t.hh <= '23' AND t.mm <= '59' AND t.ss <= '59' THEN try_cast(
            t.date || ' ' || t.hh || ':' || t.mm || ':' || t.ss || '.' || rpad(t.fraction, 6, '0')
            AS TIMESTAMP
        ) END AS local_ts,
        coalesce(try_cast(t.zone_hh AS INT) * 60 + try_cast(t.zone_mm AS INT), 0)
            * if(t.sign = '-', -1, 1) AS zone_minutes
    FROM split
)
SELECT * EXCLUDE (local_ts, zone_minutes),
    CASE WHEN abs(zone_minutes) <= 18 * 60 THEN local_ts - to_minutes(zone_minutes) END AS event_ts
FROM numbered
