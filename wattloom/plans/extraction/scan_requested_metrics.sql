SELECT r.request_id, count(DISTINCT chunk_no) AS n_chunks,
       count(DISTINCT a.response_id) AS n_answered, count(record_no) AS n_records,
       sum(list_sum(measures)) AS value_total
FROM extract_requests r
LEFT JOIN $plan_request_chunks c ON c.request_id = r.request_id
LEFT JOIN $call_answers a
    ON a.grid_id = r.grid_id AND a.metric_id = c.metric_id AND a.entity_kind = c.entity_kind
    AND a.endpoint = c.endpoint AND a.start_date = chunk_start AND a.end_date = chunk_end
LEFT JOIN $response_records x ON x.response_id = a.response_id
GROUP BY ALL
