SELECT * REPLACE (make_timestamp(epoch_us(received_at)) AS received_at),
       CASE WHEN regexp_full_match(
                event_time, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,9})?')
                AND NOT starts_with(event_time, '0000')
            THEN TRY_CAST(left(event_time, 23) AS TIMESTAMP) END AS rowtime
FROM device_actions
