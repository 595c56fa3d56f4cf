SELECT actionid, deviceid, rowtime,
       count(*) OVER recent AS recent_actions,
       count(*) FILTER (event_name = 'raiseFault') OVER recent AS recent_faults
FROM history_actions
WHERE rowtime IS NOT NULL
WINDOW recent AS (PARTITION BY deviceid ORDER BY rowtime RANGE INTERVAL 10 MINUTE PRECEDING)
