SELECT if(arrived_at < TIMESTAMP '2025-04-10', 1, 2) AS run_no, kind, topic, partition_no,
    count(*) AS row_count, min(offset_no) AS first_offset, max(offset_no) AS last_offset
FROM {{stored_messages}}
GROUP BY ALL
