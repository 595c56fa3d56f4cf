SELECT time_bucket(INTERVAL 10 MINUTE, rowtime) AS window_start,
       window_start + INTERVAL 10 MINUTE AS window_end,
       count(*) AS number_of_results
FROM actions
WHERE rowtime IS NOT NULL
GROUP BY window_start
