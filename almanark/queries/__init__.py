"""Predefined jobs that run against a data directory.

Each job takes a SparkSession and a directory containing ``raw_data``, ``api_pages``, ``categories_indicateurs``
and ``country_register`` as Parquet, and returns a DataFrame. The input directory is never modified. Jobs that
persist tables or models write to the warehouse at ``out_dir``; if it is omitted, outputs go to shared scratch
storage for the lifetime of the application.

Each ``x_sql`` module provides DuckDB reference queries for module ``x``, and tests verify that the results match.
"""
