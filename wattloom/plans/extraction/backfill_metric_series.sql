WITH days AS (
    SELECT grid_id, metric_id, variant_pos, entity_kind, grain, dataset, d::DATE AS day,
           if(grain = 'daily' AND metric_id = 'CapEfecNeta', 1, 30) AS chunk_days
    FROM (
        SELECT *, unnest(range(DATE '2024-01-01', DATE '2024-05-01', INTERVAL 1 DAY)) AS d
        FROM (SELECT *, unnest((SELECT list(DISTINCT grid_id) FROM api_responses)) AS grid_id
              FROM metric_catalog WHERE dataset IS NOT NULL AND grain IN ('hourly', 'daily'))
    )
), chunks AS (
    SELECT grid_id, metric_id, variant_pos, entity_kind, grain AS endpoint, dataset,
           min(day) AS start_date, max(day) AS end_date
    FROM days
    GROUP BY grid_id, metric_id, variant_pos, entity_kind, grain, dataset, month(day),
             (dayofmonth(day) - 1) // chunk_days
)
SELECT grid_id, metric_id, variant_pos, dataset, count(DISTINCT start_date) AS n_chunks,
       count(*) FILTER (response_id IS NULL) AS n_unanswered, count(record_no) AS n_records,
       min(market_date) AS first_date, max(market_date) AS last_date,
       sum(list_sum(measures)) AS value_total
FROM chunks
LEFT JOIN $call_answers USING (grid_id, endpoint, metric_id, entity_kind, start_date, end_date)
LEFT JOIN (SELECT response_id, record_no, market_date, measures FROM $response_records)
    USING (response_id)
GROUP BY ALL
