SELECT message_id, deviceid, name, status, rowtime, received_at
FROM checked_messages
WHERE topic = 'fleet/status' AND reason IS NULL
