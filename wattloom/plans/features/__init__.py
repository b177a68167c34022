"""Feature engineering: build the daily feature table and related tables from raw readings."""
