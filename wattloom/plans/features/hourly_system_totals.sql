WITH totals AS (
    SELECT grid_id, dataset, market_date, hour_no, count(*) AS n_entities, sum(v) AS total
    FROM $current_hours
    WHERE dataset IN ('emisiones_CO2eq', 'consumo_combustible_MBTU', 'disponibilidad_real')
    GROUP BY ALL
)
SELECT grid_id, dataset, market_date, n_entities, $hour_columns
FROM (SELECT grid_id, dataset, market_date, n_entities, list(total ORDER BY hour_no) AS hours
      FROM totals GROUP BY ALL)
