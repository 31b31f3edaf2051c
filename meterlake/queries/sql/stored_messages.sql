-- Each message with the store that it belongs in.
SELECT topic, partition_no, offset_no, arrived_at, coalesce(kind, 'rejects') AS kind
FROM broker_messages LEFT JOIN {{accepted_messages}} USING (topic, partition_no, offset_no)
