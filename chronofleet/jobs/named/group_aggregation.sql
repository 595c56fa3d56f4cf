SELECT count(*) AS number_of_results_per_user, userid FROM actions GROUP BY userid
