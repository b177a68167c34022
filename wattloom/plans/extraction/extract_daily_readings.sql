SELECT reading_id, grid_id, dataset, entity_code, market_date, fetched_at,
       measures[1] AS daily_value
FROM $extracted_readings WHERE endpoint = 'daily'
