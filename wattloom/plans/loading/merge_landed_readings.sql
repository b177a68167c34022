WITH landed AS (
    SELECT * FROM $series_lines
    WHERE grain = 'daily' AND grid_id IS NOT NULL AND entity_code IS NOT NULL
      AND market_date IS NOT NULL
    QUALIFY line_id = max(line_id) OVER (PARTITION BY grid_id, dataset, entity_code, market_date)
)
SELECT grid_id, dataset, entity_code, market_date,
       if(line_id IS NULL, daily_value, measures[1]) AS daily_value,
       CASE WHEN line_id IS NULL THEN 'kept' WHEN reading_id IS NULL THEN 'inserted'
            ELSE 'replaced' END AS merge_action
FROM $current_daily FULL JOIN landed USING (grid_id, dataset, entity_code, market_date)
