SELECT 'per_user' AS statement_name, userid AS group_id, count(*) AS number_of_results
FROM history_actions GROUP BY userid
UNION ALL
SELECT 'per_device', deviceid, count(*) FROM history_actions WHERE deviceid > 1 GROUP BY deviceid
UNION ALL
SELECT 'reported_once', deviceid, count(*) FROM history_reports
WHERE deviceid IS NOT NULL GROUP BY deviceid HAVING count(*) = 1
