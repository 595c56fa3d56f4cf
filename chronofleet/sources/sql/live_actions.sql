SELECT message_id, actionid, userid, deviceid, event_name, rowtime, received_at
FROM checked_messages
WHERE topic = 'fleet/actions' AND reason IS NULL
