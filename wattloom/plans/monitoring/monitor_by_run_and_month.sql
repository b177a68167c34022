SELECT *, CASE WHEN logged_rmse > 0 THEN rmse / logged_rmse END AS rmse_ratio
FROM (
    SELECT coalesce(run_id, 'unknown') AS run_id,
           date_trunc('month', logged_at)::DATE AS month_start,
           count(*) AS n_pairs, avg(miss) AS bias, avg(abs(miss)) AS mae,
           sqrt(avg(miss * miss)) AS rmse, $r2 AS r2
    FROM $complete_pairs GROUP BY ALL
)
LEFT JOIN (SELECT run_id, if(isnan(rmse), NULL, rmse) AS logged_rmse FROM model_runs) USING (run_id)
