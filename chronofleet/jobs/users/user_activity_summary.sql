WITH accounts AS (
    SELECT nameid AS userid, name
    FROM file_users
    WHERE nameid IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY nameid ORDER BY time_value DESC NULLS LAST, file_name DESC, line_no DESC) = 1
), activity AS (
    SELECT userid, count(*) AS actions, count(DISTINCT deviceid) AS devices,
           max(rowtime) AS last_action_time
    FROM history_actions
    WHERE userid IS NOT NULL
    GROUP BY userid
)
SELECT userid, accounts.userid IS NOT NULL AS registered, name,
       coalesce(actions, 0) AS actions, coalesce(devices, 0) AS devices, last_action_time
FROM accounts FULL JOIN activity USING (userid)
