SELECT min(response_id) AS first_response_id, grid_id, endpoint, metric_id, entity_kind,
       start_date, end_date, count(*) AS n_attempts,
       count(*) FILTER (http_status IS DISTINCT FROM 200) AS n_failed,
       count(*) FILTER (http_status = 200 AND size IS NULL) AS n_malformed,
       max(response_id) FILTER (size IS NOT NULL) AS chosen_response_id,
       arg_max(size, response_id) FILTER (size IS NOT NULL) AS n_items,
       CASE WHEN n_items IS NULL THEN 'refetch' WHEN n_items = 0 THEN 'empty' ELSE 'ok' END
           AS outcome
FROM api_responses
LEFT JOIN (SELECT response_id, len(items)::INT AS size FROM $usable_responses) USING (response_id)
GROUP BY grid_id, endpoint, metric_id, entity_kind, start_date, end_date
