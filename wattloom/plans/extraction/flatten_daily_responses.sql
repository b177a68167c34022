SELECT response_id, record_no, grid_id, metric_id, market_date, record ->> 'Code' AS entity_code,
       measures[1] AS daily_value
FROM $response_records WHERE endpoint = 'daily'
