SELECT source, actionid, deviceid, rowtime, received_at, watermark,
       epoch_ms(watermark) - epoch_ms(window_end) AS late_by_ms
FROM arrivals
WHERE window_end <= watermark
