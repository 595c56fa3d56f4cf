SELECT deviceid, window_start, window_start + INTERVAL 10 MINUTE AS window_end,
       count(*) AS status_changes
FROM (
    SELECT deviceid,
           time_bucket(INTERVAL 5 MINUTE, rowtime) - to_minutes(unnest([0, 5])) AS window_start
    FROM timeline
    WHERE status <> previous_status
)
GROUP BY deviceid, window_start
HAVING count(*) >= 4
