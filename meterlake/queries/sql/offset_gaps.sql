SELECT topic, partition_no, lag(offset_no) OVER in_order + 1 AS first_missing,
    offset_no - 1 AS last_missing, offset_no - lag(offset_no) OVER in_order - 1 AS missing_count,
    lag(arrived_at) OVER in_order AS arrived_before, arrived_at AS arrived_after
FROM broker_messages
WINDOW in_order AS (PARTITION BY topic, partition_no ORDER BY offset_no)
QUALIFY missing_count > 0
