"""Warehouse models (long panel, wide panel, star schema and feature table) and their data quality checks."""
