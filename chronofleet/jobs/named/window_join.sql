SELECT a.event_name, r.name, a.deviceid,
       time_bucket(INTERVAL 10 MINUTE, a.rowtime) AS window_start,
       window_start + INTERVAL 10 MINUTE AS window_end
FROM actions a
JOIN reports r
  ON a.deviceid = r.deviceid
 AND time_bucket(INTERVAL 10 MINUTE, a.rowtime) = time_bucket(INTERVAL 10 MINUTE, r.rowtime)
