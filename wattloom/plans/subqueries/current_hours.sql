-- 24 rows for each current hourly reading, missing hours included.
SELECT * EXCLUDE (hours), date_trunc('month', market_date)::DATE AS month_start,
       unnest(range(1, 25))::INT AS hour_no, unnest(hours) AS v
FROM $current_hourly
