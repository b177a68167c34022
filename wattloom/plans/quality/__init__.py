"""Data quality checks and repairs for raw readings, to run before feature engineering."""
