"""Training and evaluation of the spot-price model."""
