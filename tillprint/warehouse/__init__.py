"""Staging, the star schema and their data-quality checks."""
