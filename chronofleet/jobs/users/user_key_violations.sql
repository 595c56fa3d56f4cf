SELECT nameid, count(*) AS record_count, count(DISTINCT name) AS distinct_names,
       min(time_value) AS first_time, max(time_value) AS last_time
FROM file_users
GROUP BY nameid
HAVING count(*) > 1 OR nameid IS NULL
