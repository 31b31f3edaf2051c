-- The top-level members of each decoded message; of a repeated key, the last.
SELECT topic, partition_no, offset_no, kind, arrived_at, member.key AS field, member.value,
    member.type
FROM {{decoded_messages}}, json_each(if(outcome = 'ok', text, '{}')) AS member
QUALIFY row_number() OVER (
    PARTITION BY topic, partition_no, offset_no, member.key ORDER BY member.id DESC
) = 1
