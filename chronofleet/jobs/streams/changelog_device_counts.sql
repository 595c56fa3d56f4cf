WITH daily AS (
    SELECT received_at::DATE AS delivery_day, deviceid,
           (sum(count(*)) OVER (PARTITION BY deviceid ORDER BY delivery_day))::BIGINT AS new_count,
           new_count - count(*) AS old_count
    FROM history_actions
    WHERE deviceid > 1
    GROUP BY delivery_day, deviceid
)
SELECT delivery_day, if(old_count = 0, '+I', '+U') AS op, deviceid,
       new_count AS number_of_results_for_device
FROM daily
UNION ALL
SELECT delivery_day, '-U', deviceid, old_count FROM daily WHERE old_count > 0
