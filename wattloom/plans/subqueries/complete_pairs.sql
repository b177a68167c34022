-- Log rows with a prediction, beside the real price of the day at whose midnight they stand.
SELECT l.grid_id, market_date, run_id, logged_at, $price AS actual, $prediction AS predicted,
       predicted - actual AS miss
FROM prediction_log l
JOIN feature_archive a ON l.grid_id = a.grid_id AND prediction_date = market_date::TIMESTAMP
WHERE NOT isnan($price) AND NOT isnan($prediction)
