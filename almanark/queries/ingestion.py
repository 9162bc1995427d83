"""Queries that fetch, validate and ingest API pages."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, octet_length, zeroifnull

from almanark.ingest import audits, discovery
from almanark.ingest.envelopes import read_envelopes
from almanark.ingest.fetches import reconcile, review_pages, resolve_fetch_states
from almanark.ingest.loader import ingest_pages
from almanark.ingest.lookback import DEFAULT_LOOKBACK, get_latest_rows
from almanark.ingest.new_fields import field_values
from almanark.ingest.paging import RecordedService, land_pages
from almanark.ingest.records import flat_fields, typed_records
from almanark.operators.layout import ensure_min_parallelism
from almanark.plans.refresh import ingest_into
from almanark.plans.restart_drill import ingest_with_interruptions
from almanark.queries.workspace import get_job_warehouse, open_writable_log
from almanark.schemas import FETCH_KEY, PAGE_KEY, RAW_LOG
from almanark.session import run_concurrently
from almanark.sources.inputs import read_pages, read_raw_data, table_location
from almanark.sources.parquet import read_parquet
from almanark.sources.scratch import scratch_location
from almanark.sources.service import request_path


def paged_api_scan(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Replay every recorded fetch through the paginated client, and list each request's status and response size."""
    pages = read_pages(spark, data_dir)
    landed = land_pages(
        pages,
        RecordedService(pages),
        get_job_warehouse(spark, out_dir).table("api_pages"),
    )
    body_bytes = octet_length("body").cast("bigint").alias("body_bytes")
    return landed.select(
        *PAGE_KEY, request_path().alias("request"), "status", body_bytes
    )


def page_envelope_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation result of every landed page, to diagnose failed fetches."""
    return _load_envelopes(spark, data_dir).drop("fetched_at").distinct()


def reconcile_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per fetch whether it failed, and whether the records received match the announced total."""
    fetches = resolve_fetch_states(_load_envelopes(spark, data_dir))
    return reconcile(fetches).select(
        *FETCH_KEY, "outcome", "failed_page", "announced", "received"
    )


def fetch_indicators(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the records of complete fetches; ``fetch_report`` lists each rejected fetch with its reason."""
    report = get_job_warehouse(spark, out_dir).table("fetch_report")
    records = typed_records(review_pages(read_pages(spark, data_dir), report).accepted)
    return records.select(*PAGE_KEY, "position", *flat_fields())


def json_load_inferred(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the records into a table with an inferred schema, and profile every field found."""
    json_location = scratch_location(spark, "records")
    discovery.export_records(
        review_pages(read_pages(spark, data_dir)).accepted, json_location
    )
    table = get_job_warehouse(spark, out_dir).table("records")
    load_table = partial(
        discovery.load_with_detected_schema, spark, json_location, table
    )
    _, field_profile = run_concurrently(
        spark, [load_table, partial(discovery.field_census, spark, json_location)]
    )
    return field_profile


def incremental_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append new records to a writable copy of the raw log, and return the appended rows."""
    history_location = table_location(data_dir, "raw_data")
    ingestion = ingest_into(
        get_job_warehouse(spark, out_dir), read_pages(spark, data_dir), history_location
    )
    return ingestion.appended.select("row_hash", "inserted_at", *flat_fields())


def log_schema_evolution(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest with schema evolution, adding a typed column per new field, and list the values in those columns."""
    warehouse = get_job_warehouse(spark, out_dir)
    ingest_into(
        warehouse,
        read_pages(spark, data_dir),
        table_location(data_dir, "raw_data"),
        grow=True,
    )
    log = warehouse.raw_log()
    return field_values(log.read(), log.fields() or [])


def first_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the initial load into a new log, and report each run's counts and the log's cumulative row count."""
    log = get_job_warehouse(spark, out_dir).raw_log()
    runs = ingest_pages(read_pages(spark, data_dir), log).runs
    rows_per_run = log.read().groupBy(col("inserted_at").alias("run_at")).count()
    # An unpartitioned window is safe here because there is only one row per run.
    log_rows = zeroifnull(F.sum("count").over(Window.orderBy("run_at"))).alias(
        "log_rows"
    )
    return runs.join(rows_per_run, "run_at", "left").select(
        "run_at", "fetched", "appended", log_rows, "outcome"
    )


def ingest_restart(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest with two forced restarts, then count the final log's rows and distinct row hashes per load."""
    log = open_writable_log(get_job_warehouse(spark, out_dir), data_dir)
    ingest_with_interruptions(read_pages(spark, data_dir), log)
    hash_counts = log.read().groupBy("inserted_at", "row_hash").count()
    return hash_counts.groupBy("inserted_at").agg(
        F.sum("count").alias("n_rows"), count("*").alias("n_hashes")
    )


def recent_hashes_topk(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the hashes of the latest 300,000 log rows, which a bounded lookback would deduplicate against."""
    by_hash = get_latest_rows(read_raw_data(spark, data_dir)).groupBy("row_hash")
    return by_hash.agg(
        count("*").alias("n_rows"), F.max("inserted_at").alias("last_inserted_at")
    )


def missed_reversions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values that remain stale because the API reverted to a previously ingested record."""
    return audits.find_missed_reversions(
        read_pages(spark, data_dir), read_raw_data(spark, data_dir)
    )


def vanished_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored observations that the API no longer returns."""
    return audits.find_vanished_observations(
        read_pages(spark, data_dir), read_raw_data(spark, data_dir)
    )


def lookback_shortfall(
    spark: SparkSession, data_dir: str, lookback: int = DEFAULT_LOOKBACK
) -> DataFrame:
    """Count the existing records that a bounded lookback would re-ingest per run, to check that it is long enough."""
    return audits.lookback_shortfall(
        read_pages(spark, data_dir), read_raw_data(spark, data_dir), lookback
    )


def fingerprint_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the log rows in each load whose content no longer matches their row hash."""
    raw = read_parquet(spark, RAW_LOG, table_location(data_dir, "raw_data"))
    mismatch_counts = (
        audits.find_hash_mismatches(raw)
        .groupBy("inserted_at")
        .agg(count("*").alias("n_altered"))
    )
    row_counts = raw.groupBy("inserted_at").agg(count("*").alias("n_rows"))
    return row_counts.join(mismatch_counts, "inserted_at", "left").fillna(
        0, "n_altered"
    )


def _load_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_envelopes(ensure_min_parallelism(read_pages(spark, data_dir)))
