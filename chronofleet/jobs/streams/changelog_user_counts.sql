WITH daily AS (
    SELECT received_at::DATE AS delivery_day, userid,
           (sum(count(*)) OVER (PARTITION BY userid ORDER BY delivery_day))::BIGINT AS new_count,
           new_count - count(*) AS old_count
    FROM history_actions
    GROUP BY delivery_day, userid
)
SELECT delivery_day, if(old_count = 0, '+I', '+U') AS op, userid,
       new_count AS number_of_results_per_user
FROM daily
UNION ALL
SELECT delivery_day, '-U', userid, old_count FROM daily WHERE old_count > 0
