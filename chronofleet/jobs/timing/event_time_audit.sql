SELECT deviceid,
       count(*) AS record_count,
       count(*) - count(event_time) AS missing_times,
       count(event_time) - count(rowtime) AS unreadable_times,
       count(*) FILTER (delay_ms < 0) AS ahead_times,
       list(delay_ms ORDER BY delay_ms)[(count(delay_ms) + 1) // 2] AS median_delay_ms,
       max(delay_ms) AS max_delay_ms
FROM (
    SELECT *, epoch_ms(date_trunc('millisecond', received_at)) - epoch_ms(rowtime) AS delay_ms
    FROM (SELECT * FROM history_actions UNION ALL BY NAME SELECT * FROM history_reports)
)
GROUP BY deviceid
