-- All hourly rows as delivered, with their hours as a list in which NaN has become null.
SELECT reading_id, grid_id, dataset, entity_code, market_date, fetched_at,
       [if(isnan(v), NULL, v) FOR v IN raw_hours] AS hours
FROM (SELECT *, list_value(*COLUMNS('^values_hour')) AS raw_hours FROM hourly_readings)
