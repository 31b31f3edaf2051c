SELECT topic, partition_no, offset_no, field, reason, sha256(payload) AS payload_sha256
FROM {{checked_fields}}
WHERE reason IS NOT NULL
UNION ALL
SELECT topic, partition_no, offset_no, '$', outcome, sha256(payload)
FROM {{decoded_messages}}
WHERE outcome != 'ok'
