SELECT actionid, userid, deviceid, event_name, rowtime,
       time_bucket(INTERVAL 10 MINUTE, rowtime) AS window_start,
       window_start + INTERVAL 10 MINUTE AS window_end
FROM history_actions
WHERE rowtime IS NOT NULL
