SELECT prompt_id, user_id, team, model, event_ts AS prompt_ts,
    ((SELECT max(arrival_date) FROM {{timed_events}}) - arrival_date)::INT AS waited_days,
    if(prompt_id IN (SELECT prompt_id FROM bronze_responses), 'unreadable_response', 'no_response')
        AS reason
FROM {{readable_prompts}}
WHERE prompt_id NOT IN (SELECT prompt_id FROM {{readable_responses}})
