WITH cells AS (
    SELECT grid_id, market_date, dataset, hour_no, v FROM $current_hours
    UNION ALL
    SELECT grid_id, market_date, dataset, 0, daily_value FROM $current_daily
)
SELECT * FROM $grid_measures
