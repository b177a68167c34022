SELECT response_id, record_no, grid_id, metric_id, market_date, entity_code, $hour_columns
FROM (
    SELECT *, record ->> '$.Values.code' AS entity_code, measures AS hours
    FROM $response_records WHERE endpoint = 'hourly'
)
