SELECT message_id, 'action' AS record_kind, actionid, userid, deviceid, event_name,
       NULL AS name, NULL AS status, rowtime
FROM live_actions
UNION ALL
SELECT message_id, 'status', NULL, NULL, deviceid, NULL, name, status, rowtime
FROM live_reports
