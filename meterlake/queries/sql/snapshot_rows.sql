SELECT try_cast(left(day_text, 10) AS DATE) AS day, * EXCLUDE (day_text)
FROM gold_snapshot
WHERE regexp_matches(day_text, '^\d{4}-\d\d-\d\d') AND day_text >= '0001' AND day IS NOT NULL
