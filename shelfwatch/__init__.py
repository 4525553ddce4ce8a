"""Stockout detection and order-feed analytics on PySpark."""

__version__ = "0.1.0"
