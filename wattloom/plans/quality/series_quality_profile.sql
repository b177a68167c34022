SELECT grid_id, dataset, n_rows, n_rows - n_ids AS n_repeats, count(*) AS n_current,
       n_ids - count(*) AS n_superseded, count(DISTINCT entity_code) AS n_entities,
       count(DISTINCT market_date) AS n_days,
       count(*) FILTER (list_count(hours) = 0) AS n_empty,
       count(*) FILTER (list_count(hours) BETWEEN 1 AND 23) AS n_partial,
       sum(len([v FOR v IN hours IF v < 0]))::BIGINT AS n_negative,
       min(list_min(hours)) AS min_value, max(list_max(hours)) AS max_value
FROM $current_hourly
JOIN (SELECT grid_id, dataset, count(*) AS n_rows, count(DISTINCT reading_id) AS n_ids
      FROM hourly_readings GROUP BY ALL) USING (grid_id, dataset)
GROUP BY grid_id, dataset, n_rows, n_ids
