WITH weeks AS (
    SELECT user_id, date_trunc('week', event_ts)::DATE AS active_week,
        date_trunc('week', min(event_ts) OVER (PARTITION BY user_id))::DATE AS cohort_week
    FROM {{readable_prompts}}
), cohorts AS (
    SELECT cohort_week, count(DISTINCT user_id) AS cohort_users FROM weeks GROUP BY ALL
)
SELECT cohort_week, ((active_week - cohort_week) // 7)::INT AS weeks_later,
    count(DISTINCT user_id) AS active_users, cohort_users, active_users / cohort_users AS retention
FROM weeks JOIN cohorts USING (cohort_week)
GROUP BY cohort_week, weeks_later, cohort_users
