WITH scarce AS (
    SELECT grid_id, market_date + to_hours(hour_no - 1) AS hour_start, v, daily_value
    FROM $current_hours h JOIN $current_daily d USING (grid_id, entity_code, market_date)
    WHERE entity_code = 'Sistema' AND h.dataset = 'precio_bolsa_nacional'
      AND d.dataset = 'precio_escasez' AND v > daily_value
)
SELECT grid_id, min(hour_start) AS started_at, max(hour_start) + INTERVAL 1 HOUR AS ended_at,
       count(*) AS n_hours, max(v) AS peak_price, sum(v - daily_value) AS excess_total
FROM (SELECT *, row_number() OVER (PARTITION BY grid_id ORDER BY hour_start) AS place FROM scarce)
GROUP BY grid_id, hour_start - to_hours(place)
