WITH starts AS (
    SELECT userid, rowtime AS session_start
    FROM history_actions
    WHERE rowtime IS NOT NULL
    QUALIFY coalesce(
        rowtime > lag(rowtime) OVER (PARTITION BY userid ORDER BY rowtime) + INTERVAL 10 MINUTE,
        true)
)
SELECT a.userid, session_start, max(rowtime) + INTERVAL 10 MINUTE AS session_end,
       count(*) AS actions, count(DISTINCT deviceid) AS devices,
       count(*) FILTER (event_name = 'raiseFault') AS faults
FROM history_actions a
ASOF JOIN starts s ON a.userid = s.userid AND a.rowtime >= s.session_start
GROUP BY a.userid, session_start
