SELECT grid_id, market_date, if(isnan(COLUMNS('_daily')), NULL, COLUMNS('_daily'))
FROM feature_archive
