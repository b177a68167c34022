-- The current hourly readings, with their hours as a list in which NaN has become null.
SELECT * FROM $delivered_hourly
QUALIFY row_number() OVER (PARTITION BY grid_id, dataset, entity_code, market_date
                           ORDER BY fetched_at DESC, reading_id DESC) = 1
