SELECT request_id,
       CASE WHEN NOT EXISTS (FROM metric_catalog k WHERE k.metric_id = r.metric_id)
                THEN 'unknown_metric'
            WHEN c.metric_id IS NULL THEN 'unknown_variant'
            WHEN start_date IS NULL OR end_date IS NULL OR start_date > end_date THEN 'bad_range'
            ELSE 'ok' END AS outcome,
       entity_kind, grain, dataset
FROM extract_requests r
LEFT JOIN metric_catalog c ON c.metric_id = r.metric_id AND c.variant_pos = r.variant_pos
