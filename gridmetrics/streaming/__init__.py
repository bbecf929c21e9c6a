"""Continuous ingestion of hourly results as exports arrive."""
