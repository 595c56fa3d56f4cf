SELECT actionid, userid, a.deviceid, event_name, a.rowtime AS action_time,
       status, t.rowtime AS device_status_time
FROM history_actions a
ASOF LEFT JOIN timeline t ON a.deviceid = t.deviceid AND a.rowtime >= t.rowtime
