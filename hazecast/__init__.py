"""Hourly air-quality features, model training and forecasts for many locations, on PySpark."""

__version__ = "0.1.0"
