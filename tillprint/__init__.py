"""Customer analytics on Spark: build explainable customer profiles from raw point-of-sale transactions."""

__version__ = "0.1.0"
