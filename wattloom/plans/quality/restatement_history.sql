WITH versions AS (
    SELECT *, lag(reading_id) OVER w AS previous_reading_id, lag(fetched_at) OVER w AS old_time,
           lag(hours) OVER w AS old_hours, row_number() OVER w::INT AS version_no,
           lead(reading_id) OVER w IS NULL AS is_current
    FROM (SELECT DISTINCT * FROM $delivered_hourly)
    WINDOW w AS (PARTITION BY grid_id, dataset, entity_code, market_date
                 ORDER BY fetched_at, reading_id)
)
SELECT reading_id, dataset, market_date, previous_reading_id, version_no,
       date_sub('second', old_time, fetched_at) AS delay_seconds,
       len([h FOR h IN range(1, 25) IF hours[h] IS DISTINCT FROM old_hours[h]])::INT
           AS n_hours_changed,
       coalesce(list_sum(old_hours), 0) AS old_total, coalesce(list_sum(hours), 0) AS new_total,
       is_current
FROM versions WHERE version_no > 1
