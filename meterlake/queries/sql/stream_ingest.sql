SELECT kind, arrived_at::DATE AS arrival_date, strftime(arrived_at, '%H') AS arrival_hour,
    count(*) AS row_count
FROM {{stored_messages}}
GROUP BY ALL
