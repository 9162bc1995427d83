"""Streaming jobs over landed API pages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    octet_length,
    spark_partition_id,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery

from almanark.ingest.envelopes import HTTP_OK, read_envelopes
from almanark.ingest.fetches import accepted_pages, resolve_fetch_states
from almanark.ingest.known import FingerprintIndex
from almanark.ingest.loader import find_new_records
from almanark.ingest.records import as_log_rows, fingerprinted_records
from almanark.operators.joins import union_all
from almanark.operators.layout import ensure_min_parallelism
from almanark.plans.warehouse import Warehouse
from almanark.schemas import FETCH_KEY, PAGE_KEY, PAGES
from almanark.sources.keyed import DELETED_COLUMN, KeyedTable
from almanark.sources.scratch import materialize
from almanark.streaming.runner import start_job

_SALT_BUCKETS = 256


def monitor_health(
    pages: DataFrame,
    warehouse: Warehouse,
    interval: str | None = None,
    window: str = "10 minutes",
) -> StreamingQuery:
    """Maintain ``fetch_health``: response, timeout, HTTP error and byte counts per ``fetched_at`` window.

    Streaming deduplication has no map-side step, so it runs in two stages: first on a salted key, which spreads
    one page's duplicates across tasks to avoid skew, and then on the page key alone.
    """
    status = col("status")
    windowed_df = (
        pages.select(
            *PAGE_KEY,
            status,
            "fetched_at",
            zeroifnull(octet_length("body")).alias("size"),
        )
        .withColumn("salt", spark_partition_id() % _SALT_BUCKETS)
        .dropDuplicates([*PAGE_KEY, "salt"])
        .dropDuplicates([*PAGE_KEY])
        .groupBy(F.window("fetched_at", window))
        .agg(
            count("*").alias("n_responses"),
            count_if(status.isNull()).alias("n_timeouts"),
            count_if(status != HTTP_OK).alias("n_http_errors"),
            F.sum("size").alias("body_bytes"),
        )
    )
    health_df = windowed_df.select(
        col("window.start").alias("window_start"), *windowed_df.columns[1:]
    )
    health_table = warehouse.keyed_table("fetch_health")
    return start_job(
        health_df, health_table.merge, warehouse.stream_state("fetch_health"), interval
    )


def track_completion(
    pages: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Maintain ``fetch_status``: whether each fetch is complete, failed or waiting for a page."""
    state_location = warehouse.stream_state("fetch_completion")
    envelope_table = KeyedTable(
        warehouse.spark, f"{state_location}/envelopes", PAGE_KEY
    )
    status_table = warehouse.keyed_table("fetch_status")
    return start_job(
        pages,
        lambda batch_df: status_table.merge(
            _update_affected_fetches(batch_df, envelope_table)
        ),
        state_location,
        interval,
    )


def ingest_continuously(
    pages: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Append each new record to the raw log exactly once, as soon as its fetch is complete.

    Pages of incomplete fetches are buffered in a table rather than in one task's state, so a fetch can be any size.
    The log is scanned once to build a fingerprint index; each micro-batch looks up only its own indicators and dates.
    """
    state_location = warehouse.stream_state("page_ingest")
    envelope_table = KeyedTable(
        warehouse.spark, f"{state_location}/envelopes", PAGE_KEY
    )
    buffer_table = KeyedTable(
        warehouse.spark, f"{state_location}/held_pages", PAGE_KEY, PAGES
    )
    fingerprint_index = FingerprintIndex(
        warehouse.raw_log(), f"{state_location}/fingerprints"
    )

    def process_batch(batch_df: DataFrame) -> None:
        fetches_df = materialize(_update_affected_fetches(batch_df, envelope_table))
        buffered_df = buffer_table.read()
        _append_new_records(
            batch_df.unionByName(buffered_df), fetches_df, fingerprint_index
        )

        # Evict buffered pages only after their records have been committed to the log.
        is_waiting = col("state") == "waiting"
        upserts_df = batch_df.join(
            fetches_df.filter(is_waiting), list(FETCH_KEY), "left_semi"
        ).dropDuplicates(list(PAGE_KEY))
        deletes_df = buffered_df.join(
            fetches_df.filter(~is_waiting), list(FETCH_KEY), "left_semi"
        ).select(*PAGE_KEY)
        buffer_table.merge(
            union_all(
                [
                    upserts_df.withColumn(DELETED_COLUMN, lit(False)),
                    deletes_df.withColumn(DELETED_COLUMN, lit(True)),
                ]
            )
        )

    return start_job(pages, process_batch, state_location, interval)


def _update_affected_fetches(
    batch_df: DataFrame, envelope_table: KeyedTable
) -> DataFrame:
    """Upsert the batch's envelopes and recompute each affected fetch's state from all of its envelopes."""
    upserted_df = envelope_table.merge(
        read_envelopes(ensure_min_parallelism(batch_df)).distinct()
    )
    return resolve_fetch_states(
        envelope_table.matching(materialize(upserted_df.select(*FETCH_KEY).distinct()))
    )


def _append_new_records(
    pages: DataFrame, fetches_df: DataFrame, fingerprint_index: FingerprintIndex
) -> None:
    n_records = (
        fetches_df.filter(col("state") == "complete").agg(F.sum("n_records")).first()[0]
    )
    if not n_records:
        return
    records_df = materialize(fingerprinted_records(accepted_pages(pages, fetches_df)))
    log_version = fingerprint_index.catch_up()
    fingerprint_index.consolidate()
    new_records = find_new_records(
        records_df, n_records, fingerprint_index.near(records_df)
    )
    if not new_records.fingerprints.isEmpty():
        fingerprint_index.log.append(
            as_log_rows(new_records.records.distinct()), after=log_version
        )
