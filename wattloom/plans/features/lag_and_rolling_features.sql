SELECT a.grid_id, a.market_date,
       max(v) FILTER (measure = '$price' AND p.market_date = a.market_date - 1) AS price_lag1,
       max(v) FILTER (measure = '$price' AND p.market_date = a.market_date - 7) AS price_lag7,
       avg(v) FILTER (measure = '$price' AND p.market_date >= a.market_date - 7) AS price_mean7,
       avg(v) FILTER (measure = '$price') AS price_mean30,
       max(v) FILTER (measure = '$price') AS price_max30,
       count(v) FILTER (measure = '$price') AS n_prices30,
       avg(v) FILTER (measure = 'aportes_energia_sistema_daily') AS inflow_mean30
FROM (SELECT grid_id, market_date, unnest(range(1, 31))::INT AS back FROM feature_archive) a
LEFT JOIN $archive_cells p ON p.grid_id = a.grid_id AND p.market_date = a.market_date - back
GROUP BY ALL
