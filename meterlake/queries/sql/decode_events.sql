SELECT topic, partition_no, offset_no, d.kind, outcome,
    CASE WHEN outcome = 'ok' THEN count(field)::INT END AS field_count,
    max(value ->> '$') FILTER (field = 'event_type' AND type = 'VARCHAR') AS event_type,
    max(value ->> '$') FILTER (field = 'team' AND type = 'VARCHAR') AS team
FROM {{decoded_messages}} d
LEFT JOIN {{message_members}} m USING (topic, partition_no, offset_no)
GROUP BY topic, partition_no, offset_no, d.kind, outcome
