SELECT count(*) AS number_of_results FROM file_users GROUP BY nameid
