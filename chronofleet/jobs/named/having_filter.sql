SELECT deviceid, count(*) AS number_of_results_for_device
FROM actions
GROUP BY deviceid
HAVING deviceid > 1
