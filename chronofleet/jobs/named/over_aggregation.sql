SELECT actionid, userid, deviceid, event_name,
       count(*) OVER (PARTITION BY deviceid ORDER BY rowtime) AS number_of_results_per_device
FROM actions
WHERE rowtime IS NOT NULL
