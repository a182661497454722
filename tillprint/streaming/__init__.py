"""Incremental updates of the clean lines and their summaries as new exports arrive."""
