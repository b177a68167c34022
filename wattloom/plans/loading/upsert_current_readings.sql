SELECT grid_id, dataset, entity_code, market_date, reading_id, fetched_at,
       list_count(hours)::INT AS n_hours, coalesce(list_sum(hours), 0) AS day_total
FROM $current_hourly
