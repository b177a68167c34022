WITH limits AS (
    SELECT grid_id, dataset, entity_code,
           list(v ORDER BY v)[(95 * count(*) + 99) // 100] AS series_p95
    FROM $current_hours WHERE v IS NOT NULL GROUP BY ALL
)
SELECT grid_id, dataset, entity_code, market_date, hour_no, v AS hour_value, series_p95,
       if(v < 0, 'negative', 'spike') AS reason
FROM $current_hours JOIN limits USING (grid_id, dataset, entity_code)
WHERE v < 0 OR (series_p95 > 0 AND v > 10 * series_p95)
