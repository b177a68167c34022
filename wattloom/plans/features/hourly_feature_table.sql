SELECT grid_id, market_date, hour_no,
       sum(v) FILTER (dataset = 'generacion_sistema') AS generation,
       sum(v) FILTER (dataset = 'generacion_ideal_sistema') AS ideal_generation,
       sum(v) FILTER (dataset = 'perdidas_sistema') AS losses,
       coalesce(sum(v) FILTER (dataset = 'emisiones_CO2eq'), 0) AS emissions,
       sum(v) FILTER (dataset = 'dema_real') AS demand,
       coalesce(sum(v) FILTER (dataset = 'exportaciones'), 0) AS exports,
       coalesce(sum(v) FILTER (dataset = 'importaciones'), 0) AS imports,
       sum(v) FILTER (dataset = 'precio_bolsa_nacional') AS spot_price,
       sum(v) FILTER (dataset = 'consumo_combustible_MBTU') AS fuel,
       sum(v) FILTER (dataset = 'disponibilidad_real') AS availability
FROM $current_hours
WHERE dataset IN ('generacion_sistema', 'generacion_ideal_sistema', 'perdidas_sistema',
                  'emisiones_CO2eq', 'dema_real', 'exportaciones', 'importaciones',
                  'precio_bolsa_nacional', 'consumo_combustible_MBTU', 'disponibilidad_real')
GROUP BY ALL
