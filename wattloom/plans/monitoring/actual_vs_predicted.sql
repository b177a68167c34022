SELECT a.grid_id, market_date, if(isnan($price), NULL, $price) AS real_value,
       if(isnan($prediction), NULL, $prediction) AS predicted_value
FROM prediction_log l
JOIN feature_archive a ON l.grid_id = a.grid_id AND prediction_date = market_date::TIMESTAMP
ORDER BY market_date
