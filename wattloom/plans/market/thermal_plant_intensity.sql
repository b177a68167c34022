WITH matched AS (
    SELECT grid_id, entity_code, month_start, made.v AS output, used.v,
           used.dataset = 'consumo_combustible_MBTU' AS is_fuel
    FROM $current_hours made
    JOIN $current_hours used USING (grid_id, entity_code, month_start, market_date, hour_no)
    WHERE made.dataset = 'generacion_planta_recurso' AND made.v > 0 AND used.v IS NOT NULL
      AND used.dataset IN ('consumo_combustible_MBTU', 'emisiones_CO2eq')
)
SELECT grid_id, entity_code, month_start, count(*) FILTER (is_fuel) AS n_fuel_hours,
       count(*) FILTER (NOT is_fuel) AS n_emission_hours,
       1000 * sum(v) FILTER (is_fuel) / sum(output) FILTER (is_fuel) AS mbtu_per_mwh,
       1000 * sum(v) FILTER (NOT is_fuel) / sum(output) FILTER (NOT is_fuel) AS tonnes_per_mwh
FROM matched GROUP BY ALL
