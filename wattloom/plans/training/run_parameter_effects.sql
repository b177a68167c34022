SELECT experiment, param_name, param_value, count(*) AS n_runs, avg(mse) AS mean_mse,
       min(mse) AS min_mse, first(run_id ORDER BY mse, started_at DESC, run_id) AS best_run_id
FROM (SELECT DISTINCT experiment, run_id, started_at, mse, unnest(params, recursive := true)
      FROM model_runs WHERE NOT isnan(mse))
WHERE param_name IS NOT NULL AND param_value IS NOT NULL
GROUP BY ALL
