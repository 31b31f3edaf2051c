WITH bronze_prompts AS {{ingest_prompts}}, bronze_responses AS {{ingest_responses}}
SELECT * FROM {{gold_model_daily}}
