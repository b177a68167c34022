SELECT grid_id, market_date,
       list(v ORDER BY list_position($measure_names, measure)) FILTER (measure != '$price')
           AS feature_values,
       (count(*) FILTER (measure != '$price' AND v IS NULL))::INT AS n_missing,
       max(v) FILTER (measure = '$price') AS price
FROM $archive_cells GROUP BY ALL
