SELECT environment,
       time_bucket(INTERVAL 10 MINUTE, rowtime) AS window_start,
       window_start + INTERVAL 10 MINUTE AS window_end,
       count(*) AS number_of_results
FROM (
    SELECT 'testing' AS environment, rowtime FROM file_actions
    UNION ALL
    SELECT 'live', rowtime FROM live_actions
)
WHERE rowtime IS NOT NULL
GROUP BY environment, window_start
