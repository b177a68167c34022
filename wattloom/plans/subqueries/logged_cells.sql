-- The prediction log with one row per entry and feature; NaN has become null.
SELECT grid_id, prediction_date, logged_at, measure, if(isnan(raw_value), NULL, raw_value) AS v
FROM prediction_log UNPIVOT INCLUDE NULLS (raw_value FOR measure IN (COLUMNS('_daily')))
WHERE measure != '$prediction'
