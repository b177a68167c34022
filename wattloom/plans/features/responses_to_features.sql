WITH series (metric_id, entity_kind, grain, dataset) AS (VALUES
    ('Gene', 'Sistema', 'hourly', 'generacion_sistema'),
    ('GeneIdea', 'Sistema', 'hourly', 'generacion_ideal_sistema'),
    ('PerdidasEner', 'Sistema', 'hourly', 'perdidas_sistema'),
    ('VoluUtilDiarEner', 'Sistema', 'daily', 'volumen_util_energia_sistema'),
    ('EmisionesCO2Eq', 'Recurso', 'hourly', 'emisiones_CO2eq'),
    ('AporEner', 'Sistema', 'daily', 'aportes_energia_sistema'),
    ('AporEnerMediHist', 'Sistema', 'daily', 'aportes_energia_sistema_media_historica'),
    ('CapaUtilDiarEner', 'Sistema', 'daily', 'capacidad_util_energia'),
    ('DemaReal', 'Sistema', 'hourly', 'dema_real'),
    ('ExpoEner', 'Sistema', 'hourly', 'exportaciones'),
    ('ImpoEner', 'Sistema', 'hourly', 'importaciones'),
    ('PrecBolsNaci', 'Sistema', 'hourly', 'precio_bolsa_nacional'),
    ('PrecEsca', 'Sistema', 'daily', 'precio_escasez'),
    ('ConsCombustibleMBTU', 'Recurso', 'hourly', 'consumo_combustible_MBTU'),
    ('DispoReal', 'Recurso', 'hourly', 'disponibilidad_real')
), cells AS (
    SELECT grid_id, market_date, dataset, unnest(if(endpoint = grain, measures, [])) AS v,
           unnest(if(grain = 'hourly', range(1, 25), [0])) AS hour_no
    FROM $response_records JOIN series USING (metric_id, entity_kind)
    WHERE endpoint IN ('hourly', 'daily') AND market_date IS NOT NULL
      AND response_id IN (SELECT response_id FROM $call_answers)
)
SELECT * FROM $grid_measures
