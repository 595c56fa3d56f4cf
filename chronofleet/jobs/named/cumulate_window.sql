SELECT window_start, window_end, count(*) AS number_of_results
FROM (
    SELECT rowtime,
           time_bucket(INTERVAL 10 MINUTE, rowtime) AS window_start,
           window_start + to_minutes(unnest([2, 4, 6, 8, 10])) AS window_end
    FROM actions
)
WHERE rowtime < window_end
GROUP BY window_start, window_end
