-- DuckDB's JSON reader allows NaN, Infinity and trailing commas, so these are looked for
-- in the text outside strings.
WITH texts AS (
    SELECT *, if(topic = 'llm.prompts', 'prompts', 'responses') AS kind,
        try(decode(payload)) AS text
    FROM broker_messages
)
SELECT *, CASE
    WHEN payload IS NULL THEN 'no_payload'
    WHEN text IS NULL THEN 'bad_utf8'
    WHEN NOT json_valid(text) OR regexp_matches(
        regexp_replace(text, '"(?:[^"\\]|\\.)*"', '""', 'g'), '(?i)nan|inf|,\s*[\]}]'
    ) THEN 'bad_json'
    WHEN NOT regexp_matches(text, '^\s*\{') THEN 'not_object'
    ELSE 'ok' END AS outcome
FROM texts
