SELECT grid_id, count(*) AS n_pairs, sqrt(avg(miss * miss)) AS rmse, $r2 AS r2,
       max(logged_at) AS last_logged_at
FROM $complete_pairs GROUP BY ALL
