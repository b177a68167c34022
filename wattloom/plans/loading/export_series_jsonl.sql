SELECT dataset, grid_id, market_date, count(*) AS n_rows,
       sum(24 - list_count(hours))::BIGINT AS n_missing, sum(list_sum(hours)) AS value_total,
       max(reading_id) AS max_reading_id, max(fetched_at) AS last_fetched_at
FROM $delivered_hourly GROUP BY ALL
