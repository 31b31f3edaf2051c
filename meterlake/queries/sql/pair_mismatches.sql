SELECT prompt_id, count(*) AS pairs,
    count(*) FILTER (p.user_id != r.user_id) AS other_user,
    count(*) FILTER (p.team != r.team) AS other_team,
    count(*) FILTER (p.model != r.model) AS other_model,
    count(*) FILTER (r.event_ts < p.event_ts) AS response_first
FROM {{readable_prompts}} p JOIN {{readable_responses}} r USING (prompt_id)
GROUP BY prompt_id
HAVING other_user + other_team + other_model + response_first > 0
