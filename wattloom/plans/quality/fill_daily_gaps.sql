WITH calendar AS (
    SELECT grid_id, dataset, entity_code,
           unnest(generate_series(min(market_date), max(market_date), INTERVAL 1 DAY))::DATE
               AS market_date
    FROM daily_readings GROUP BY grid_id, dataset, entity_code
), known AS (
    SELECT *, market_date AS day FROM $current_daily WHERE daily_value IS NOT NULL
)
SELECT grid_id, dataset, entity_code, market_date,
       if(b.day = a.day, b.daily_value, b.daily_value
          + (a.daily_value - b.daily_value) * (market_date - b.day) / (a.day - b.day))
           AS filled_value,
       CASE WHEN b.day = a.day THEN 'observed' WHEN b.day < a.day THEN 'interpolated'
            ELSE 'unknown' END AS origin
FROM (SELECT *, -epoch(market_date) AS backwards FROM calendar)
ASOF LEFT JOIN known b USING (grid_id, dataset, entity_code, market_date)
ASOF LEFT JOIN (SELECT * EXCLUDE (market_date), -epoch(day) AS backwards FROM known) a
    USING (grid_id, dataset, entity_code, backwards)
