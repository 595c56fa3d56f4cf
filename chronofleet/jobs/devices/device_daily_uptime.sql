WITH report_days AS (
    SELECT unnest(generate_series(
        date_trunc('day', min(received_at)), max(received_at), INTERVAL 1 DAY)) AS midnight
    FROM history_reports
), held AS (
    SELECT *, epoch_ms(least(next_time, midnight + INTERVAL 1 DAY))
              - epoch_ms(greatest(rowtime, midnight)) AS held_ms
    FROM timeline
    JOIN report_days ON rowtime < midnight + INTERVAL 1 DAY
)
SELECT deviceid, midnight::DATE AS report_day,
       sum(held_ms)::BIGINT AS known_ms,
       coalesce(sum(held_ms) FILTER (status = 'online'), 0)::BIGINT AS online_ms,
       online_ms / known_ms AS uptime
FROM held
WHERE held_ms > 0
GROUP BY deviceid, midnight
