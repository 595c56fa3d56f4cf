SELECT window_start, window_end, count(*) AS actions,
       count(DISTINCT userid) AS users, count(DISTINCT deviceid) AS devices
FROM (
    SELECT *, time_bucket(INTERVAL 1 DAY, rowtime) AS window_start,
           window_start + to_hours(unnest(range(1, 25))) AS window_end
    FROM history_actions
)
WHERE rowtime < window_end
GROUP BY window_start, window_end
