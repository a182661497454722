"""Feature attribution and feature importance for the purchase propensity model."""
