WITH figures AS (
    SELECT grid_id, entity_code, market_date, dataset, coalesce(list_sum(hours), 0) AS v
    FROM $current_hourly
    WHERE dataset IN ('generacion_planta_recurso', 'generacion_ideal_planta_recurso',
                      'consumo_combustible_MBTU', 'emisiones_CO2eq')
    UNION ALL
    SELECT grid_id, entity_code, market_date, dataset, list_avg(hours)
    FROM $current_hourly WHERE dataset IN ('disponibilidad_real', 'precio_oferta_despacho')
    UNION ALL
    SELECT grid_id, entity_code, market_date, dataset, daily_value
    FROM $current_daily WHERE dataset = 'capacidad_efectiva_neta'
)
SELECT grid_id, entity_code, market_date,
       max(v) FILTER (dataset = 'generacion_planta_recurso') AS generation,
       max(v) FILTER (dataset = 'generacion_ideal_planta_recurso') AS ideal_generation,
       max(v) FILTER (dataset = 'consumo_combustible_MBTU') AS fuel,
       coalesce(max(v) FILTER (dataset = 'emisiones_CO2eq'), 0) AS emissions,
       max(v) FILTER (dataset = 'disponibilidad_real') AS availability,
       max(v) FILTER (dataset = 'precio_oferta_despacho') AS offer_price,
       max(v) FILTER (dataset = 'capacidad_efectiva_neta') AS rated_power
FROM figures GROUP BY ALL
