-- The current daily readings, in which NaN has become null.
SELECT * REPLACE (if(isnan(daily_value), NULL, daily_value) AS daily_value)
FROM daily_readings
QUALIFY row_number() OVER (PARTITION BY grid_id, dataset, entity_code, market_date
                           ORDER BY fetched_at DESC, reading_id DESC) = 1
