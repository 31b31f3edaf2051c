WITH marked AS (
    SELECT *, prompt_id IN (SELECT prompt_id FROM bronze_responses WHERE flags.pii_leak) AS leaked
    FROM bronze_prompts
)
SELECT prompt_id, ts, if(leaked, '', prompt) AS prompt, prompt_hash, arrival_date, arrival_hour,
    leaked
FROM marked
