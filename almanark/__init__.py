"""Ingest, model, validate and analyse yearly country indicators on Apache Spark."""

__version__ = "0.2.0"
