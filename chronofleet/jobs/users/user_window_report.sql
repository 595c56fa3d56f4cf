SELECT window_kind, window_start, window_start + to_minutes(minutes) AS window_end,
       count(nameid) AS number_of_results
FROM (
    SELECT *, 'hop' AS window_kind, 10 AS minutes,
           time_bucket(INTERVAL 5 MINUTE, time_value) - to_minutes(unnest([0, 5])) AS window_start
    FROM file_users
    UNION ALL
    SELECT *, 'cumulate', unnest([2, 4, 6, 8, 10]), time_bucket(INTERVAL 10 MINUTE, time_value)
    FROM file_users
)
WHERE time_value < window_end
GROUP BY window_kind, window_start, minutes
