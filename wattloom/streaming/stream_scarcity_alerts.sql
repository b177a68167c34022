SELECT grid_id, market_date, daily_value AS scarcity_price, count(*)::INT AS n_hours,
       min(hour_no) AS first_hour, max(v) AS peak_price
FROM $current_hours h JOIN $current_daily d USING (grid_id, entity_code, market_date)
WHERE entity_code = 'Sistema' AND h.dataset = 'precio_bolsa_nacional'
  AND d.dataset = 'precio_escasez' AND v > daily_value
GROUP BY ALL
