SELECT grid_id, metric_id, entity_kind, market_date, count(*) AS n_records,
       sum(list_sum(measures)) AS value_total
FROM $response_records
WHERE endpoint IN ('hourly', 'daily') AND market_date IS NOT NULL
  AND response_id IN (SELECT response_id FROM $call_answers)
GROUP BY ALL
