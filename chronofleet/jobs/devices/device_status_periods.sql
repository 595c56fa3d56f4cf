SELECT deviceid, min(rowtime) AS valid_from,
       lead(min(rowtime)) OVER (PARTITION BY deviceid ORDER BY run) AS valid_to,
       status, count(*) AS report_count
FROM (
    SELECT *, count(*) FILTER (status IS DISTINCT FROM previous_status)
                  OVER (PARTITION BY deviceid ORDER BY rowtime) AS run
    FROM timeline
)
GROUP BY deviceid, run, status
