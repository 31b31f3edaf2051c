SELECT kind, arrival_date, arrival_hour, count(*) AS row_count,
    count(DISTINCT prompt_id) AS id_count
FROM {{timed_events}}
GROUP BY ALL
