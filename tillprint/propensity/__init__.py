"""Propensity models that estimate the probability of a purchase within the prediction horizon."""
