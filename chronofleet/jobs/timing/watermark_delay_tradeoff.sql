SELECT delay_seconds::BIGINT AS delay_seconds, actions,
       count(window_end) AS dropped,
       count(DISTINCT window_end) AS windows_affected,
       dropped / nullif(actions, 0) AS dropped_share
FROM (
    SELECT unnest([0, 1, 10, 60, 600, 3600, 86400]) AS delay_seconds, count(*) AS actions
    FROM arrivals
    WHERE source = 'actions'
)
LEFT JOIN arrivals ON source = 'actions' AND window_end <= watermark - to_seconds(delay_seconds)
GROUP BY delay_seconds, actions
