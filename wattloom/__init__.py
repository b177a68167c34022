"""Electricity-market data and spot-price models on Apache Spark."""

__version__ = "0.1.0"
