SELECT grid_id, dataset, market_date, count(DISTINCT entity_code) AS n_entities,
       count(v) AS n_values, coalesce(sum(v), 0) AS day_total, max(fetched_at) AS last_fetched_at
FROM $current_hours GROUP BY ALL
