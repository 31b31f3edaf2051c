WITH main_models AS (
    SELECT DISTINCT ON (user_id, week_start) user_id, week_start, model
    FROM (SELECT *, date_trunc('week', event_ts)::DATE AS week_start FROM {{readable_prompts}})
    GROUP BY user_id, week_start, model
    ORDER BY user_id, week_start, count(*) DESC, model
)
SELECT w.week_start, b.model AS from_model, w.model AS to_model, count(*) AS users
FROM main_models w JOIN main_models b ON b.user_id = w.user_id AND b.week_start = w.week_start - 7
GROUP BY ALL
