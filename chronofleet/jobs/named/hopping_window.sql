SELECT window_start, window_start + INTERVAL 10 MINUTE AS window_end, count(*) AS number_of_results
FROM (
    SELECT time_bucket(INTERVAL 5 MINUTE, rowtime) - to_minutes(unnest([0, 5])) AS window_start
    FROM actions
    WHERE rowtime IS NOT NULL
)
GROUP BY window_start
