"""Incremental ingestion of new records into the raw log.

Records are deduplicated by fingerprint, so reloading the same pages is idempotent. As a consequence, a value
that changes from A to B and back to A stays at B; ``audits.find_missed_reversions`` detects those cases.
"""

import logging
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when, zeroifnull

from almanark.ingest.fetches import review_pages
from almanark.ingest.records import as_log_rows, fingerprinted_records
from almanark.operators.joins import find_new_keys, union_all, should_prefilter
from almanark.sources.scratch import materialize, scratch_location
from almanark.sources.table import Table, list_tables

logger = logging.getLogger(__name__)

# Minimum on-disk size of a SHA-256 hash, regardless of compression.
_FINGERPRINT_BYTES = 32


class NoRecordsError(ValueError):
    """Raised when no records were fetched for any indicator in any run."""


@dataclass(frozen=True)
class IngestionResult:
    """Output and row counts of a load.

    ``appended`` holds the new log rows. ``runs`` has one row per ``run_at`` with ``fetched`` and ``appended``
    counts and an ``outcome``: ``appended``, ``unchanged``, or ``failed`` if the run fetched no records.
    """

    appended: DataFrame
    runs: DataFrame
    n_fetched: int
    n_appended: int


@dataclass(frozen=True)
class NewRecords:
    """New ``fingerprints``, each with the earliest run containing it, and all matching ``records`` from that run."""

    fingerprints: DataFrame
    records: DataFrame


def ingest_pages(
    pages: DataFrame,
    log: Table,
    fetch_report: Table | None = None,
    work_dir: str | None = None,
) -> IngestionResult:
    """Atomically append new records from the complete fetches in ``pages`` to the log.

    All runs are processed in one pass, with the same result as loading them in chronological order. Records are
    always deduplicated against the entire log; the load fails if another writer modifies the log concurrently.

    Retries for the same pages may share a ``work_dir``. A retry reuses any fingerprinted records staged there
    instead of parsing the pages again, and reads only the part of the log that previous attempts have not
    already checked.
    """
    work_dir = work_dir or scratch_location(log.spark, "load")
    fetch_report = fetch_report or Table(log.spark, f"{work_dir}/fetch_report")
    fetches, records, n_fetched = _stage_records(
        pages, fetch_report, Table(log.spark, f"{work_dir}/records")
    )

    version = log.version()
    new_records = _stage_new_records(records, n_fetched, log, version, work_dir)
    appended = as_log_rows(new_records.records)
    if not new_records.fingerprints.isEmpty():
        appended = log.append(appended, after=version)

    runs = _summarise_runs(fetches, appended)
    n_appended, n_failed, last_failed_at = runs.agg(
        zeroifnull(F.sum("appended")),
        count_if(col("outcome") == "failed"),
        F.max(when(col("outcome") == "failed", col("run_at"))).cast("string"),
    ).first()
    if n_failed:
        logger.warning(
            "%d runs failed without any record, the last at %s",
            n_failed,
            last_failed_at,
        )
    logger.info("%d records fetched, %d new", n_fetched, n_appended)
    return IngestionResult(appended, runs, n_fetched, n_appended)


def find_new_records(
    records: DataFrame,
    n_records: int | None,
    history: DataFrame,
    checkpoint: Callable[[DataFrame], DataFrame] = materialize,
) -> NewRecords:
    """Return the staged records whose fingerprints appear in neither ``history`` nor an earlier run.

    ``n_records`` is an upper bound on the record count. If given, the history is counted and, if much larger,
    prefiltered. ``checkpoint`` writes the new fingerprints to storage and reads them back.
    """
    return _select_new_records(
        records,
        checkpoint(
            find_new_keys(records, history, "row_hash", "run_at", batch_rows=n_records)
        ),
    )


def require_records(n_fetched: int) -> None:
    """Raise ``NoRecordsError`` if nothing was fetched, which indicates an outage rather than unchanged data."""
    if not n_fetched:
        raise NoRecordsError("no indicator yielded any record")


def _stage_records(
    pages: DataFrame, fetch_report: Table, staging_table: Table
) -> tuple[DataFrame, DataFrame, int]:
    """Stage fingerprinted records if needed, and return the fetch statuses, staged records and record count."""
    if staging_table.exists():
        fetches = fetch_report.read()
        return (
            fetches,
            staging_table.read(),
            fetches.agg(zeroifnull(F.sum("received"))).first()[0],
        )
    review = review_pages(pages, fetch_report)
    return (
        review.fetches,
        staging_table.replace(fingerprinted_records(review.accepted)),
        review.n_records,
    )


def _stage_new_records(
    records: DataFrame, n_records: int, log: Table, version: int, work_dir: str
) -> NewRecords:
    """Return records missing from this log version, staging their fingerprints by log and version for retries.

    Appends can only shrink the set of new records, so a previous attempt's result is checked against just the
    rows appended since. A rewrite may have deleted rows, so it requires another full scan of the log.
    """
    location = f"{work_dir}/news-{uuid.uuid5(uuid.NAMESPACE_URL, log.location).hex}"

    def get_staging_table(log_version: int) -> Table:
        return Table(
            log.spark,
            f"{location}/{log_version}",
            records.select("row_hash", "run_at").schema,
        )

    staged_version = max(map(int, list_tables(log.spark, location)), default=-1)
    if not log.base()[0] <= staged_version <= version:
        # Skip counting the log if its file size shows it is too small to benefit from prefiltering.
        may_prefilter = should_prefilter(n_records, log.size() // _FINGERPRINT_BYTES)
        return find_new_records(
            records,
            n_records if may_prefilter else None,
            log.read(),
            get_staging_table(version).replace,
        )
    new_keys = get_staging_table(staged_version).read()
    if staged_version < version:
        new_keys = find_new_records(
            new_keys,
            n_records,
            log.written_since(staged_version),
            get_staging_table(version).replace,
        ).fingerprints
    return _select_new_records(records, new_keys)


def _select_new_records(records: DataFrame, fingerprints: DataFrame) -> NewRecords:
    return NewRecords(
        fingerprints, records.join(fingerprints, ["row_hash", "run_at"], "left_semi")
    )


def _summarise_runs(fetches: DataFrame, appended: DataFrame) -> DataFrame:
    new_rows = appended.select(col("inserted_at").alias("run_at"), lit(1).alias("new"))
    counts = union_all([fetches.select("run_at", "received"), new_rows])
    runs = counts.groupBy("run_at").agg(
        F.sum("received").alias("fetched"), count("new").alias("appended")
    )
    outcome = when(col("fetched") == 0, "failed").when(
        col("appended") == 0, "unchanged"
    )
    return runs.withColumn("outcome", outcome.otherwise("appended"))
