WITH all_hourly AS (FROM hourly_readings), all_daily AS (FROM daily_readings)
SELECT * FROM (
    WITH hourly_readings AS (FROM all_hourly WHERE fetched_at < market_date + INTERVAL 2 DAY),
         daily_readings AS (FROM all_daily WHERE fetched_at < market_date + INTERVAL 2 DAY)
    SELECT * FROM $build_daily_features
)
