"""Crash recovery drill: ingestion must leave a correct log despite failures before and after the commit.

Run this against a new storage system before using it for the raw log.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from almanark.ingest.loader import IngestionResult, ingest_pages
from almanark.plans.refresh import with_retries
from almanark.sources.scratch import scratch_location
from almanark.sources.table import Table


class SimulatedCrashError(RuntimeError):
    """Failure injected by the recovery drill."""


class CrashDuringWriteTable(Table):
    """A table that simulates a crash after a partial write, before the commit."""

    def append(self, df: DataFrame, after: int | None = None) -> DataFrame:
        return super().append(df.filter(xxhash64(*df.columns) < 0), after)

    def _commit(self, name: str) -> None:
        raise SimulatedCrashError("stopped with part of the new records written")


class CrashAfterWriteTable(Table):
    """A table that simulates a crash after committing all rows, before reporting success."""

    def append(self, df: DataFrame, after: int | None = None) -> DataFrame:
        super().append(df, after)
        raise SimulatedCrashError("stopped with all new records stored")


def ingest_with_interruptions(pages: DataFrame, log: Table) -> IngestionResult:
    """Ingest in three attempts that share only persisted state, and return the successful attempt's result."""
    writers = (
        table_cls(log.spark, log.location, log.schema)
        for table_cls in (CrashDuringWriteTable, CrashAfterWriteTable, Table)
    )
    work_dir = scratch_location(log.spark, "load")
    return with_retries(
        lambda: ingest_pages(pages, next(writers), work_dir=work_dir), pause=0
    )
