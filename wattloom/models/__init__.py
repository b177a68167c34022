"""Model training, tuning, persistence and inference."""
