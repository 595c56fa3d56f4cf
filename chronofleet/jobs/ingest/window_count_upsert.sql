SELECT time_bucket(INTERVAL 10 MINUTE, rowtime) AS window_start,
       window_start + INTERVAL 10 MINUTE AS window_end,
       count(*) AS number_of_results,
       count(*) FILTER (from_file) AS added,
       bool_or(from_file) AND bool_or(NOT from_file) AS corrected
FROM (
    SELECT rowtime, false AS from_file FROM history_actions
    UNION ALL
    SELECT rowtime, true FROM file_actions
)
WHERE rowtime IS NOT NULL
GROUP BY window_start
