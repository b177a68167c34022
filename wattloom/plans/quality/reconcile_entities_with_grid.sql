WITH sides (quantity, dataset, of_entity) AS (VALUES
    ('generation', 'generacion_planta_recurso', true),
    ('generation', 'generacion_sistema', false),
    ('ideal_generation', 'generacion_ideal_planta_recurso', true),
    ('ideal_generation', 'generacion_ideal_sistema', false),
    ('demand', 'dema_real_agente', true),
    ('demand', 'dema_real', false)
)
SELECT grid_id, market_date, quantity, count(*) FILTER (of_entity) AS n_entities,
       sum(list_sum(hours)) FILTER (of_entity) AS entity_total,
       sum(list_sum(hours)) FILTER (NOT of_entity) AS grid_total,
       entity_total / nullif(grid_total, 0) AS coverage
FROM $current_hourly JOIN sides USING (dataset)
GROUP BY grid_id, market_date, quantity
