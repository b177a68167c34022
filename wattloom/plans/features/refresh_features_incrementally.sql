WITH readings AS (
    SELECT grid_id, market_date, dataset, 1 AS hour_no, 0 AS v, fetched_at FROM hourly_readings
    UNION ALL
    SELECT grid_id, market_date, dataset, 0, 0, fetched_at FROM daily_readings
), stored AS (
    WITH cells AS (FROM readings WHERE fetched_at < TIMESTAMP '2023-11-02')
    SELECT grid_id, market_date, true AS was_stored FROM $grid_measures
), touched AS (
    WITH cells AS (FROM readings WHERE fetched_at >= TIMESTAMP '2023-11-02')
    SELECT grid_id, market_date, true AS is_touched FROM $grid_measures
)
SELECT grid_id, market_date,
       CASE WHEN is_touched AND was_stored THEN 'updated' WHEN is_touched THEN 'inserted'
            ELSE 'kept' END AS refresh_action,
       COLUMNS('_daily')
FROM $build_daily_features
LEFT JOIN stored USING (grid_id, market_date)
LEFT JOIN touched USING (grid_id, market_date)
