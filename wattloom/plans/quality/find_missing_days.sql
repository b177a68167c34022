WITH present AS (
    SELECT 'hourly' AS grain, grid_id, dataset, entity_code, market_date FROM hourly_readings
    UNION
    SELECT 'daily', grid_id, dataset, entity_code, market_date FROM daily_readings
), spans AS (
    SELECT * EXCLUDE (market_date), market_date + 1 AS gap_start,
           lead(market_date) OVER (PARTITION BY grain, grid_id, dataset, entity_code
                                   ORDER BY market_date) - 1 AS gap_end
    FROM present
)
SELECT *, (gap_end - gap_start + 1)::INT AS n_days,
       if(dataset = 'capacidad_efectiva_neta', n_days, ceil(n_days / 30))::INT AS n_calls
FROM spans WHERE gap_start <= gap_end
