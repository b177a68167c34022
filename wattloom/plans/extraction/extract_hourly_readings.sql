SELECT reading_id, grid_id, dataset, entity_code, market_date, fetched_at, $hour_columns
FROM (SELECT *, measures AS hours FROM $extracted_readings) WHERE endpoint = 'hourly'
