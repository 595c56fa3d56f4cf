SELECT time_bucket(INTERVAL 10 MINUTE, time_value) AS window_start,
       window_start + INTERVAL 10 MINUTE AS window_end,
       count(nameid) AS number_of_results
FROM file_users
WHERE time_value IS NOT NULL
GROUP BY window_start
