WITH acted AS (
    SELECT deviceid, count(*) AS actions FROM history_actions GROUP BY deviceid
), reported AS (
    SELECT deviceid, count(*) AS reports FROM history_reports GROUP BY deviceid
), pairs AS (
    SELECT deviceid,
           count(*) AS regular_pairs,
           count(*) FILTER (a.rowtime >= r.rowtime) AS interval_pairs,
           count(*) FILTER (time_bucket(INTERVAL 10 MINUTE, a.rowtime)
                            = time_bucket(INTERVAL 10 MINUTE, r.rowtime)) AS window_pairs
    FROM history_actions a JOIN history_reports r USING (deviceid)
    GROUP BY deviceid
)
SELECT deviceid,
       coalesce(actions, 0) AS actions,
       coalesce(reports, 0) AS reports,
       coalesce(regular_pairs, 0) AS regular_pairs,
       coalesce(interval_pairs, 0) AS interval_pairs,
       coalesce(window_pairs, 0) AS window_pairs
FROM acted FULL JOIN reported USING (deviceid) LEFT JOIN pairs USING (deviceid)
WHERE deviceid IS NOT NULL
