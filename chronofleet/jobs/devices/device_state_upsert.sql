SELECT deviceid, name, status, rowtime
FROM (SELECT * FROM history_reports UNION ALL BY NAME SELECT * FROM live_reports)
WHERE deviceid IS NOT NULL AND status IS NOT NULL AND rowtime IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY deviceid
    ORDER BY rowtime DESC, received_at DESC, status DESC, name DESC NULLS LAST) = 1
