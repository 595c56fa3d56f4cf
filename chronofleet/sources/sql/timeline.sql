SELECT *,
       lag(status) OVER in_order AS previous_status,
       lead(rowtime) OVER in_order AS next_time
FROM (
    SELECT deviceid, rowtime, status
    FROM history_reports
    WHERE deviceid IS NOT NULL AND status IS NOT NULL AND rowtime IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY deviceid, rowtime ORDER BY received_at DESC, status DESC) = 1
)
WINDOW in_order AS (PARTITION BY deviceid ORDER BY rowtime)
