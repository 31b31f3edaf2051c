SELECT prompt_id, user_id, team, model, event_ts AS response_ts, http_status, total_cost_usd,
    if(prompt_id IN (SELECT prompt_id FROM bronze_prompts), 'unreadable_prompt', 'no_prompt')
        AS reason
FROM {{readable_responses}}
WHERE prompt_id NOT IN (SELECT prompt_id FROM {{readable_prompts}})
