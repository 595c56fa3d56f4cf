WITH signs AS (
    SELECT deviceid, rowtime FROM history_actions
    UNION
    SELECT deviceid, rowtime FROM history_reports
)
SELECT deviceid, rowtime AS silent_from,
       lead(rowtime) OVER (PARTITION BY deviceid ORDER BY rowtime) AS heard_again
FROM signs
WHERE deviceid IS NOT NULL AND rowtime IS NOT NULL
QUALIFY coalesce(heard_again, (SELECT max(rowtime) FROM signs)) > silent_from + INTERVAL 24 HOUR
