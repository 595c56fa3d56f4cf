SELECT a.deviceid, a.event_name, a.rowtime AS action_time,
       r.name, r.status, r.rowtime AS device_status_time
FROM history_actions a
JOIN history_reports r
  ON a.deviceid = r.deviceid AND a.rowtime BETWEEN r.rowtime AND r.rowtime + INTERVAL 4 MINUTE
