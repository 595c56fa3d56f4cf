SELECT deviceid, rowtime AS changed_at, status, previous_status,
       epoch_ms(rowtime) - epoch_ms(lag(rowtime) OVER in_order) AS previous_ms
FROM timeline
WHERE status IS DISTINCT FROM previous_status
WINDOW in_order AS (PARTITION BY deviceid ORDER BY rowtime)
