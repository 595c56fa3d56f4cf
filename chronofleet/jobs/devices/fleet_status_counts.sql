WITH snapshots AS (
    SELECT min(received_at) AS first_arrival,
           unnest(generate_series(time_bucket(INTERVAL 10 MINUTE, min(received_at)),
                                  max(received_at), INTERVAL 10 MINUTE)) AS snapshot_time
    FROM history_reports
)
SELECT snapshot_time, status, count(*) AS devices
FROM snapshots
JOIN timeline ON rowtime <= snapshot_time AND snapshot_time < coalesce(next_time, 'infinity')
WHERE snapshot_time >= first_arrival
GROUP BY snapshot_time, status
