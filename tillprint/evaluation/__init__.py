"""Exact evaluation metrics for purchase propensity scores."""
