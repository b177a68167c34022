SELECT grid_id, fetched_at::DATE AS fetch_date, count(*) AS n_readings,
       count(*) FILTER (fetched_at::DATE - market_date > 1) AS n_late,
       max(fetched_at::DATE - market_date)::INT AS max_lag_days,
       max(market_date) AS newest_market_date
FROM (SELECT DISTINCT * FROM daily_readings) GROUP BY ALL
