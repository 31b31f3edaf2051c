WITH unredacted AS (
    SELECT *, regexp_matches(prompt, '\[REDACTED_(EMAIL|NUMBER)\]') AS marked FROM bronze_prompts
)
SELECT arrival_date, count(*) AS prompts, count(*) FILTER (marked) AS redacted,
    count(*) FILTER (emails + numbers > 0) AS exposed,
    count(*) FILTER (prompt != '' AND NOT marked AND left(sha256(prompt), 16) != prompt_hash)
        AS altered
FROM {{redacted_texts}}
GROUP BY arrival_date
