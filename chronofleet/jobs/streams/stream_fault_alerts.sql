SELECT deviceid, window_start, window_start + INTERVAL 10 MINUTE AS window_end,
       count(*) AS faults, min(rowtime) AS first_fault_time, max(rowtime) AS last_fault_time
FROM (
    SELECT DISTINCT deviceid, actionid, rowtime,
           time_bucket(INTERVAL 5 MINUTE, rowtime) - to_minutes(unnest([0, 5])) AS window_start
    FROM history_actions
    WHERE event_name = 'raiseFault' AND deviceid IS NOT NULL AND rowtime IS NOT NULL
)
GROUP BY deviceid, window_start
HAVING count(*) >= 3
