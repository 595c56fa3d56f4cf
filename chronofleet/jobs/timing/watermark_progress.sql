SELECT arrival_minute,
       max(max(action_time)) OVER so_far AS action_watermark,
       max(max(status_time)) OVER so_far AS status_watermark,
       CASE WHEN action_watermark < status_watermark THEN action_watermark
            WHEN action_watermark >= status_watermark THEN status_watermark END AS join_watermark
FROM (
    SELECT date_trunc('minute', received_at) AS arrival_minute,
           rowtime AS action_time, NULL AS status_time
    FROM history_actions
    UNION ALL
    SELECT date_trunc('minute', received_at), NULL, rowtime FROM history_reports
)
GROUP BY arrival_minute
WINDOW so_far AS (ORDER BY arrival_minute)
