SELECT window_end - INTERVAL 10 MINUTE AS window_start, window_end,
       count(*) FILTER (watermark IS NULL OR watermark < window_end) AS number_of_results,
       count(*) FILTER (window_end <= watermark) AS dropped
FROM arrivals
WHERE source = 'actions'
GROUP BY window_end
