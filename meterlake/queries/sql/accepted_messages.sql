-- Each message without errors, with the texts of its required fields in the map "event".
WITH valid AS (
    SELECT topic, partition_no, offset_no, kind, arrived_at,
        map(list(field ORDER BY field), list(coalesce(content, '') ORDER BY field)) AS event
    FROM {{checked_fields}}
    GROUP BY ALL
    HAVING count(reason) = 0
), sent AS (
    SELECT topic, partition_no, offset_no, list(field ORDER BY field) AS fields
    FROM {{message_members}}
    GROUP BY ALL
)
SELECT topic, partition_no, offset_no, kind, event,
    coalesce(array_to_string([f FOR f IN fields IF NOT map_contains(event, f)], ','), '')
        AS extra_keys,
    arrived_at::DATE AS arrival_date, strftime(arrived_at, '%H') AS arrival_hour
FROM valid JOIN sent USING (topic, partition_no, offset_no)
