"""Team form, forecasts and league analytics for head-to-head games, on Spark."""

__version__ = "0.1.0"
