WITH metrics AS (
    SELECT count(*) AS n_pairs, avg(miss * miss) AS mse, $r2 AS r2 FROM $complete_pairs
), matches AS (
    FROM prediction_log l
    JOIN feature_archive a ON l.grid_id = a.grid_id AND prediction_date = market_date::TIMESTAMP
)
SELECT n_pairs, (SELECT count(*) FROM matches) - n_pairs AS n_incomplete,
       (SELECT count(*) FROM prediction_log) - (SELECT count(*) FROM matches) AS n_unmatched,
       mse, sqrt(mse) AS rmse, r2, printf('%.2f', rmse) AS rmse_text, printf('%.3f', r2) AS r2_text
FROM metrics
