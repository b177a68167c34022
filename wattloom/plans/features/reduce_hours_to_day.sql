SELECT DISTINCT reading_id, dataset, market_date, list_count(hours)::INT AS n_hours,
       coalesce(list_sum(hours), 0) AS day_sum, list_avg(hours) AS day_mean,
       day_sum / 24 AS day_over_24
FROM $delivered_hourly
