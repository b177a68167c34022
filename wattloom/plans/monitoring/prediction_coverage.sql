WITH moments AS (
    SELECT grid_id, prediction_date, market_date, coalesce(n, 0) AS times
    FROM (SELECT grid_id, prediction_date, count(*) AS n FROM prediction_log GROUP BY ALL)
    FULL JOIN (SELECT grid_id, market_date, market_date::TIMESTAMP AS prediction_date
               FROM feature_archive) USING (grid_id, prediction_date)
)
SELECT grid_id, count(market_date) FILTER (times = 0) AS n_never,
       count(market_date) FILTER (times = 1) AS n_once,
       count(market_date) FILTER (times > 1) AS n_often,
       coalesce(max(times) FILTER (market_date IS NOT NULL), 0) AS max_times,
       coalesce(sum(times) FILTER (prediction_date::TIME != TIME '00:00'), 0)::BIGINT
           AS n_off_midnight,
       coalesce(sum(times) FILTER (prediction_date::TIME = TIME '00:00' AND market_date IS NULL),
                0)::BIGINT AS n_unknown_day
FROM moments GROUP BY ALL
