"""Ingestion from the paginated JSON service into the append-only raw log."""
