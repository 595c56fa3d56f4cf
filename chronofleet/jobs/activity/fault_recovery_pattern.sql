WITH numbered AS (
    SELECT deviceid, rowtime, event_name,
           row_number() OVER (PARTITION BY deviceid ORDER BY rowtime, actionid, event_name) AS place
    FROM history_actions
    WHERE deviceid IS NOT NULL AND rowtime IS NOT NULL
), runs AS (
    SELECT deviceid, min(rowtime) AS first_fault_time, count(*) AS faults, max(place) + 1 AS place
    FROM (
        SELECT *, place - row_number() OVER (PARTITION BY deviceid ORDER BY place) AS run
        FROM numbered
        WHERE event_name = 'raiseFault'
    )
    GROUP BY deviceid, run
)
SELECT deviceid, first_fault_time, faults, event_name AS recovery_event, rowtime AS recovery_time
FROM runs JOIN numbered USING (deviceid, place)
WHERE faults >= 2
  AND event_name IN ('retryLink', 'reboot')
  AND rowtime <= first_fault_time + INTERVAL 10 MINUTE
