SELECT *,
       time_bucket(INTERVAL 10 MINUTE, rowtime) + INTERVAL 10 MINUTE AS window_end,
       max(rowtime) OVER (
           PARTITION BY source ORDER BY epoch_us(received_at)
           RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS watermark
FROM (
    SELECT 'actions' AS source, actionid, deviceid, rowtime, received_at FROM history_actions
    UNION ALL
    SELECT 'status', NULL, deviceid, rowtime, received_at FROM history_reports
)
WHERE rowtime IS NOT NULL
