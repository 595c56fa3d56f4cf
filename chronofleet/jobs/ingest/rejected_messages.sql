SELECT message_id, topic, reason,
       CASE WHEN reason = 'unknown_field' THEN array_to_string(undeclared, ',')
       END AS unknown_fields,
       octet_length(payload) AS payload_bytes
FROM checked_messages
WHERE reason IS NOT NULL
