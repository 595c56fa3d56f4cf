SELECT time_bucket(INTERVAL 10 MINUTE, a.rowtime) AS window_start,
       window_start + INTERVAL 10 MINUTE AS window_end,
       event_name, status, count(*) AS pair_count
FROM history_actions a
JOIN history_reports r
  ON a.deviceid = r.deviceid
 AND time_bucket(INTERVAL 10 MINUTE, a.rowtime) = time_bucket(INTERVAL 10 MINUTE, r.rowtime)
GROUP BY window_start, event_name, status
