SELECT grid_id, entity_code, month_start, count(*) AS n_hours,
       count(*) FILTER (made.v > ideal.v) AS n_hours_above,
       coalesce(sum(made.v - ideal.v) FILTER (made.v > ideal.v), 0) AS energy_above,
       coalesce(sum(ideal.v - made.v) FILTER (made.v < ideal.v), 0) AS energy_below,
       sum(ideal.v) AS ideal_energy
FROM $current_hours made
JOIN $current_hours ideal USING (grid_id, entity_code, month_start, market_date, hour_no)
WHERE made.dataset = 'generacion_planta_recurso' AND made.v IS NOT NULL
  AND ideal.dataset = 'generacion_ideal_planta_recurso' AND ideal.v IS NOT NULL
GROUP BY ALL
