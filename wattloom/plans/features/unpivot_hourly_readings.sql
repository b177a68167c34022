SELECT grid_id, dataset, entity_code, market_date + to_hours(hour_no - 1) AS hour_start,
       v AS hour_value
FROM $current_hours WHERE v IS NOT NULL
