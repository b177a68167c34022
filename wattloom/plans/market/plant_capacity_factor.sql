SELECT grid_id, entity_code, month_start,
       count(DISTINCT market_date) FILTER (rating IS NULL) AS n_unrated_days,
       count(v + rating) AS n_hours, coalesce(sum(v) FILTER (rating IS NOT NULL), 0) AS energy,
       coalesce(sum(rating) FILTER (v IS NOT NULL), 0) AS potential,
       energy / nullif(potential, 0) AS capacity_factor
FROM (FROM $current_hours WHERE dataset = 'generacion_planta_recurso')
ASOF LEFT JOIN (
    SELECT grid_id, entity_code, market_date, daily_value AS rating
    FROM $current_daily WHERE dataset = 'capacidad_efectiva_neta' AND daily_value > 0
) USING (grid_id, entity_code, market_date)
GROUP BY grid_id, entity_code, month_start
