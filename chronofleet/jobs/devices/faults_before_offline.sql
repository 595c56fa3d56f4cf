SELECT o.deviceid, offline_time,
       count(a.rowtime) AS actions,
       count(*) FILTER (event_name = 'raiseFault') AS faults,
       max(a.rowtime) FILTER (event_name = 'raiseFault') AS last_fault_time
FROM (
    SELECT DISTINCT deviceid, rowtime AS offline_time
    FROM history_reports
    WHERE status = 'offline' AND deviceid IS NOT NULL AND rowtime IS NOT NULL
) o
LEFT JOIN history_actions a
  ON a.deviceid = o.deviceid
 AND a.rowtime BETWEEN offline_time - INTERVAL 30 MINUTE AND offline_time
GROUP BY o.deviceid, offline_time
