-- The direct members of each message's flags object; of a repeated key, the last.
SELECT topic, partition_no, offset_no, kind, arrived_at, flag.key AS field, flag.value, flag.type
FROM (SELECT * FROM {{message_members}} WHERE field = 'flags' AND type = 'OBJECT') AS flags,
    json_each(flags.value) AS flag
QUALIFY row_number() OVER (
    PARTITION BY topic, partition_no, offset_no, flag.key ORDER BY flag.id DESC
) = 1
