WITH all_prompts AS (
    SELECT * FROM bronze_prompts UNION ALL BY NAME SELECT * FROM {{ingest_prompts}}
), all_responses AS (
    SELECT * FROM bronze_responses UNION ALL BY NAME SELECT * FROM {{ingest_responses}}
)
SELECT * FROM (
    WITH bronze_prompts AS (SELECT * FROM all_prompts),
        bronze_responses AS (SELECT * FROM all_responses)
    SELECT * FROM {{gold_model_daily}}
)
