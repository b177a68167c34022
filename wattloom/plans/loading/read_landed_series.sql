WITH checked AS (
    SELECT *, CASE WHEN NOT is_object THEN 'malformed'
                   WHEN grid_id IS NULL OR entity_code IS NULL OR market_date IS NULL THEN 'bad_key'
                   ELSE 'ok' END AS outcome
    FROM $series_lines WHERE grain = 'hourly'
)
SELECT line_id, dataset, outcome, grid_id, entity_code, market_date,
       list_count(measures)::INT AS n_hours, coalesce(list_sum(measures), 0) AS day_total
FROM checked WHERE outcome = 'ok'
UNION ALL BY NAME
SELECT line_id, dataset, outcome FROM checked WHERE outcome != 'ok'
