SELECT grid_id, market_date, export_reading_id, import_reading_id, exports, imports
FROM (SELECT grid_id, market_date, reading_id AS export_reading_id,
             coalesce(list_sum(hours), 0) AS exports
      FROM $delivered_hourly WHERE dataset = 'exportaciones')
FULL JOIN (SELECT grid_id, market_date, reading_id AS import_reading_id,
                  coalesce(list_sum(hours), 0) AS imports
           FROM $delivered_hourly WHERE dataset = 'importaciones')
    USING (grid_id, market_date)
