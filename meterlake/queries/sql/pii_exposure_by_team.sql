WITH unredacted AS (SELECT DISTINCT * FROM call_log)
SELECT team, count(*) AS calls, count(*) FILTER (emails > 0) AS with_email,
    count(*) FILTER (numbers > 0) AS with_number,
    avg((emails + numbers > 0)::INT) AS redacted_share,
    count(*) FILTER (flags.pii_leak) AS flagged,
    count(*) FILTER (flags.pii_leak AND emails + numbers = 0) AS flagged_unredacted
FROM {{redacted_texts}}
GROUP BY team
