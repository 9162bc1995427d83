"""Approximate queries backed by sketches and Bloom filters."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from almanark.analytics import sketches
from almanark.ingest.fetches import review_pages
from almanark.ingest.records import fingerprinted_records
from almanark.operators.bloom import build_bloom_filter, probe_bloom_filter
from almanark.queries.workspace import get_job_warehouse, load_panel_values
from almanark.session import run_concurrently
from almanark.sources.inputs import read_pages, read_raw_data


def approx_distinct_counts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store monthly sketches and use them to estimate distinct countries and observations per month."""
    monthly_sketches = sketches.monthly_sketches(read_raw_data(spark, data_dir))
    return sketches.distinct_counts(
        get_job_warehouse(spark, out_dir).publish_table(
            "monthly_sketches", monthly_sketches
        )
    )


def approx_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each indicator's quantiles for use as plausibility bounds."""
    return sketches.value_quantiles(load_panel_values(spark, data_dir))


def approx_heavy_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter country codes (at least 1% of log rows) using fixed memory."""
    return sketches.heavy_hitter_countries(read_raw_data(spark, data_dir))


def approx_seen_filter(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store a Bloom filter of the log's row hashes and probe it with fetched records; false means definitely new."""
    bloom_blocks = build_bloom_filter(read_raw_data(spark, data_dir), "row_hash")
    publish_filter = partial(
        get_job_warehouse(spark, out_dir).publish_table, "seen_filter", bloom_blocks
    )
    bloom_filter, review = run_concurrently(
        spark, [publish_filter, partial(review_pages, read_pages(spark, data_dir))]
    )
    fetched_hashes = (
        fingerprinted_records(review.accepted).select("row_hash").distinct()
    )
    return probe_bloom_filter(fetched_hashes, "row_hash", bloom_filter, "maybe_seen")
