SELECT grain, period_start, grouping(event_name) = 1 AS is_total, event_name,
       count(*) AS actions, count(DISTINCT deviceid) AS devices
FROM (
    SELECT *, unnest(['ten_minutes', 'hour', 'day']) AS grain,
           time_bucket(to_minutes(unnest([10, 60, 1440])), rowtime) AS period_start
    FROM history_actions
    WHERE rowtime IS NOT NULL
)
GROUP BY grain, period_start, ROLLUP (event_name)
