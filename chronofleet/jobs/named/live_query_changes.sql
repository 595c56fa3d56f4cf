SELECT message_id, op, userid, n - (op = '-U')::BIGINT AS number_of_results_per_user
FROM (
    SELECT *, unnest(if(n = 1, ['+I'], ['-U', '+U'])) AS op
    FROM (
        SELECT message_id, userid,
               row_number() OVER (PARTITION BY userid ORDER BY received_at, message_id) AS n
        FROM live_actions
    )
)
