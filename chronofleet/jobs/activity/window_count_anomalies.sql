WITH calendar AS (
    SELECT unnest(range(date_trunc('day', min(received_at)),
                        date_trunc('day', max(received_at)) + INTERVAL 1 DAY,
                        INTERVAL 10 MINUTE)) AS window_start
    FROM history_actions
), counts AS (
    SELECT window_start, window_start::TIME AS time_of_day, count(rowtime) AS actions
    FROM calendar
    LEFT JOIN history_actions ON time_bucket(INTERVAL 10 MINUTE, rowtime) = window_start
    GROUP BY window_start
), usual AS (
    SELECT time_of_day, list(actions ORDER BY actions)[(count(*) + 1) // 2] AS usual_actions
    FROM counts
    GROUP BY time_of_day
)
SELECT window_start, actions, usual_actions,
       CASE WHEN actions > 3 * usual_actions + 10 THEN 'surge'
            WHEN usual_actions > 3 * actions + 10 THEN 'drop' END AS direction
FROM counts JOIN usual USING (time_of_day)
WHERE direction IS NOT NULL
