SELECT *, energy / nullif(sum(energy) OVER (PARTITION BY grid_id, month_start), 0) AS energy_share
FROM (
    SELECT h.grid_id, month_start,
           coalesce(nullif(lower(trim(e.technology, ' ')), ''), 'unknown') AS technology,
           count(DISTINCT entity_code) AS n_plants, coalesce(sum(v), 0) AS energy
    FROM $current_hours h LEFT JOIN market_entities e USING (entity_code)
    WHERE dataset = 'generacion_planta_recurso' GROUP BY ALL
)
