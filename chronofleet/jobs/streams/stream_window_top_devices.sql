SELECT window_start, window_start + INTERVAL 10 MINUTE AS window_end,
       row_number() OVER (PARTITION BY window_start ORDER BY count(*) DESC, deviceid) AS rownum,
       deviceid, count(*) AS number_of_results
FROM (
    SELECT deviceid, time_bucket(INTERVAL 10 MINUTE, rowtime) AS window_start FROM history_actions
)
WHERE deviceid IS NOT NULL AND window_start IS NOT NULL
GROUP BY window_start, deviceid
QUALIFY rownum <= 3
