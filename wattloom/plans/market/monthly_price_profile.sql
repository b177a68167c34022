SELECT grid_id, month_start, count(*) AS n_hours, avg(v) AS mean_price,
       list(v ORDER BY v)[(count(*) + 9) // 10] AS p10,
       list(v ORDER BY v)[(count(*) + 1) // 2] AS p50,
       list(v ORDER BY v)[(9 * count(*) + 9) // 10] AS p90,
       max(v) AS max_price,
       first(market_date + to_hours(hour_no - 1) ORDER BY v DESC, market_date, hour_no) AS peak_at,
       sum(v * demand) / sum(demand) AS weighted_price
FROM $current_hours
LEFT JOIN (SELECT grid_id, entity_code, market_date, hour_no, v AS demand FROM $current_hours
           WHERE dataset = 'dema_real' AND v > 0) USING (grid_id, entity_code, market_date, hour_no)
WHERE dataset = 'precio_bolsa_nacional' AND entity_code = 'Sistema' AND v IS NOT NULL
GROUP BY ALL
