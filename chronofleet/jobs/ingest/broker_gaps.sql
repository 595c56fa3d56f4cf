WITH gaps AS (
    SELECT topic,
           lag(received_at) OVER (PARTITION BY topic ORDER BY received_at) AS gap_start,
           received_at AS gap_end
    FROM message_objects
    QUALIFY gap_end > gap_start + INTERVAL 5 MINUTE
), records AS (
    SELECT 'fleet/actions' AS topic, rowtime FROM file_actions
    UNION ALL
    SELECT 'fleet/status', rowtime FROM file_reports
)
SELECT g.topic, gap_start, gap_end, count(rowtime) AS file_records
FROM gaps g
LEFT JOIN records r ON r.topic = g.topic AND gap_start < rowtime AND rowtime < gap_end
GROUP BY ALL
