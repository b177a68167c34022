SELECT DISTINCT ON (grid_id, market_date) grid_id, market_date,
       count(*) OVER same_day AS n_day, sqrt(avg(miss * miss) OVER same_day) AS day_rmse,
       count(*) OVER span AS n_30d, sqrt(avg(miss * miss) OVER span) AS rmse_30d,
       avg(abs(miss)) OVER span AS mae_30d
FROM $complete_pairs
WINDOW same_day AS (PARTITION BY grid_id, market_date),
       span AS (PARTITION BY grid_id ORDER BY market_date RANGE INTERVAL 29 DAY PRECEDING)
