WITH prompts AS (SELECT * FROM {{readable_prompts}} WHERE arrival_date < DATE '2025-03-31'),
    responses AS (SELECT * FROM {{readable_responses}} WHERE arrival_date < DATE '2025-03-31')
SELECT * FROM {{paired_events}}
