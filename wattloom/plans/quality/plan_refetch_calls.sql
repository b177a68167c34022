WITH absent AS (
    SELECT DISTINCT grid_id, grain, metric_id, entity_kind,
           unnest(generate_series(gap_start, gap_end, INTERVAL 1 DAY))::DATE AS day
    FROM $find_missing_days JOIN metric_catalog USING (grain, dataset)
)
SELECT grid_id, grain AS endpoint, metric_id, entity_kind, min(day) AS start_date,
       max(day) AS end_date
FROM absent
GROUP BY grid_id, grain, metric_id, entity_kind,
         floor((day - DATE '1970-01-01') / if(grain = 'daily' AND metric_id = 'CapEfecNeta', 1, 30))
