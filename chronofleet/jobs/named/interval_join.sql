SELECT a.deviceid, a.event_name, a.rowtime AS action_time,
       r.name, r.status, r.rowtime AS device_status_time
FROM actions a
JOIN reports r ON a.deviceid = r.deviceid AND r.rowtime <= a.rowtime
