WITH unredacted AS (SELECT * FROM call_log)
SELECT prompt_id, redacted, emails, numbers FROM {{redacted_texts}}
