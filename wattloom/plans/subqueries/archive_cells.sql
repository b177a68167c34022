-- The feature archive with one row per day and measure; NaN has become null.
SELECT grid_id, market_date, measure, if(isnan(raw_value), NULL, raw_value) AS v
FROM feature_archive UNPIVOT INCLUDE NULLS (raw_value FOR measure IN (COLUMNS('_daily')))
