SELECT experiment, n_runs, run_id, started_at, mse, model_path
FROM (SELECT experiment, count(*) AS n_runs FROM model_runs GROUP BY ALL)
LEFT JOIN (
    FROM model_runs WHERE NOT isnan(mse)
    QUALIFY row_number() OVER (PARTITION BY experiment ORDER BY mse, started_at DESC, run_id) = 1
) USING (experiment)
