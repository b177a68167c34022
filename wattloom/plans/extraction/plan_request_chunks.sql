WITH days AS (
    SELECT request_id, metric_id, entity_kind, grain, start_date,
           unnest(range(end_date - start_date + 1))::INT AS day_no,
           CASE WHEN grain = 'annual' THEN 366
                WHEN grain = 'daily' AND metric_id = 'CapEfecNeta' THEN 1
                ELSE 30 END AS chunk_days
    FROM extract_requests JOIN metric_catalog USING (metric_id, variant_pos)
)
SELECT request_id, day_no // chunk_days AS chunk_no, min(start_date + day_no) AS chunk_start,
       max(start_date + day_no) AS chunk_end, metric_id, entity_kind, grain AS endpoint
FROM days GROUP BY ALL
