"""Model monitoring: prediction accuracy, training-serving skew and feature drift."""
