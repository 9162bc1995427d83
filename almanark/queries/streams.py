"""Streaming jobs that process all available input in the data directory, then stop."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almanark import schemas
from almanark.ingest.records import flat_fields
from almanark.queries.workspace import get_job_warehouse, open_writable_log
from almanark.sources.inputs import read_lookup, table_location
from almanark.sources.scratch import materialize
from almanark.streaming.pages import (
    ingest_continuously,
    monitor_health,
    track_completion,
)
from almanark.streaming.panel import (
    maintain_panel,
    maintain_star,
    raise_revision_alerts,
)
from almanark.streaming.runner import stream_parquet


def stream_page_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest pages as they land, and return the records that were appended to the log."""
    warehouse = get_job_warehouse(spark, out_dir)
    log = open_writable_log(warehouse, data_dir)
    start_version = log.version()
    ingest_continuously(_stream_pages(spark, data_dir), warehouse).awaitTermination()
    return log.written_since(start_version).select("row_hash", *flat_fields())


def stream_fetch_completion(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Track which fetches are complete, failed or still waiting for a page."""
    warehouse = get_job_warehouse(spark, out_dir)
    track_completion(_stream_pages(spark, data_dir), warehouse).awaitTermination()
    status = warehouse.table("fetch_status").read()
    return status.select(
        *schemas.FETCH_KEY, "state", "good_pages", "n_records", "last_fetched_at"
    )


def stream_fetch_health(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Monitor API response counts, errors and data volume in ten-minute windows."""
    warehouse = get_job_warehouse(spark, out_dir)
    monitor_health(_stream_pages(spark, data_dir), warehouse).awaitTermination()
    return warehouse.table("fetch_health").read()


def stream_current_panel(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally update the long panel as raw rows arrive."""
    warehouse = get_job_warehouse(spark, out_dir)
    maintain_panel(_stream_raw_data(spark, data_dir), warehouse).awaitTermination()
    return warehouse.table("current_panel").read()


def stream_star_upkeep(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally update the star schema, and return each fact with its country, year and minimum category."""
    warehouse = get_job_warehouse(spark, out_dir)
    maintain_star(
        _stream_raw_data(spark, data_dir), read_lookup(spark, data_dir), warehouse
    ).awaitTermination()
    facts, countries, years, indicators = (
        warehouse.table(name).read()
        for name in ("fact_valeurs", "dim_pays", "dim_annee", "dim_indicateur")
    )
    categories = materialize(
        indicators.groupBy("indicateur_id").agg(F.min("categorie").alias("categorie"))
    )
    joined = (
        facts.join(countries, "pays_id")
        .join(years, "annee_id")
        .join(categories, "indicateur_id", "left")
    )
    return joined.select(*facts.columns, "countryiso3code", "annee", "categorie")


def stream_revision_alerts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Emit an alert whenever a published value is withdrawn or revised by more than 10%."""
    warehouse = get_job_warehouse(spark, out_dir)
    raise_revision_alerts(
        _stream_raw_data(spark, data_dir), warehouse
    ).awaitTermination()
    return warehouse.table("revision_alerts").read()


def _stream_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_parquet(spark, table_location(data_dir, "api_pages"), schemas.PAGES)


def _stream_raw_data(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_parquet(spark, table_location(data_dir, "raw_data"), schemas.RAW_DATA)
