SELECT grid_id, dataset, entity_code, month_start,
       coalesce(sum(v) FILTER (price IS NOT NULL), 0) AS priced_energy,
       coalesce(sum(v) FILTER (price IS NULL), 0) AS unpriced_energy,
       coalesce(sum(v * price), 0) AS spot_value,
       spot_value / nullif(priced_energy, 0) AS weighted_price
FROM $current_hours
LEFT JOIN (SELECT grid_id, market_date, hour_no, v AS price FROM $current_hours
           WHERE dataset = 'precio_bolsa_nacional' AND entity_code = 'Sistema')
    USING (grid_id, market_date, hour_no)
WHERE dataset IN ('generacion_planta_recurso', 'dema_real_agente')
GROUP BY grid_id, dataset, entity_code, month_start
