-- The feature table from `cells`, which has a row per entity, day and hour (0 for daily values).
WITH hour_totals AS (
    SELECT grid_id, market_date, dataset, hour_no, sum(v) AS total FROM cells
    WHERE if(hour_no > 0,
        dataset IN ('generacion_sistema', 'generacion_ideal_sistema', 'perdidas_sistema',
                    'emisiones_CO2eq', 'dema_real', 'exportaciones', 'importaciones',
                    'precio_bolsa_nacional', 'consumo_combustible_MBTU', 'disponibilidad_real'),
        dataset IN ('volumen_util_energia_sistema', 'aportes_energia_sistema', 'precio_escasez',
                    'aportes_energia_sistema_media_historica', 'capacidad_util_energia'))
    GROUP BY ALL
), days AS (
    SELECT grid_id, market_date,
           map(list(dataset), list(coalesce(summed, 0))) AS s,
           map(list(dataset), list(summed)) AS v,
           map(list(dataset), list(mean)) AS m
    FROM (SELECT grid_id, market_date, dataset, sum(total) AS summed, avg(total) AS mean
          FROM hour_totals GROUP BY ALL)
    GROUP BY ALL
)
SELECT grid_id, market_date,
       s['generacion_sistema'] AS generacion_sistema_daily,
       s['generacion_ideal_sistema'] AS generacion_ideal_sistema_daily,
       s['perdidas_sistema'] AS perdidas_sistema_daily,
       v['volumen_util_energia_sistema'] AS volumen_util_energia_sistema_daily,
       coalesce(s['emisiones_CO2eq'], 0) AS emisiones_sistema_daily,
       v['aportes_energia_sistema'] AS aportes_energia_sistema_daily,
       v['aportes_energia_sistema_media_historica'] AS aportes_energia_mediahist_sistema_daily,
       v['capacidad_util_energia'] AS capacidad_util_energia_sistema_daily,
       s['dema_real'] AS demanda_real_sistema_daily,
       coalesce(s['exportaciones'], 0) AS exportaciones_sistema_daily,
       coalesce(s['importaciones'], 0) AS importaciones_sistema_daily,
       s['precio_bolsa_nacional'] / 24 AS precio_bolsa_sistema_daily,
       v['precio_escasez'] AS precio_escasez_sistema_daily,
       s['consumo_combustible_MBTU'] AS comsumo_combustible_daily,
       m['disponibilidad_real'] AS disponibilidad_real_daily
FROM days
