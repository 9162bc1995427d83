"""Parquet I/O that limits each task to a few API response bodies in memory at a time.

A body can be several megabytes. By default Spark decodes 4,096 rows per batch and Parquet buffers at least
100 rows before checking their size, so data with a ``body`` column uses lower limits in any session.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from almanark.session import rebind_to_session, clone_session

_BODY_COLUMN = "body"
_SMALL_BATCH_SETTINGS = {"spark.sql.parquet.columnarReaderBatchSize": "8"}
_EARLY_FLUSH_OPTIONS = {
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "8",
}


def open_scan(
    spark: SparkSession, read_fn: Callable[[SparkSession], DataFrame]
) -> DataFrame:
    """Open a batch or streaming scan with ``read_fn``, using small reader batches if it has a ``body`` column."""
    df = read_fn(spark)
    return (
        rebind_to_session(spark, read_fn(clone_session(spark, _SMALL_BATCH_SETTINGS)))
        if _BODY_COLUMN in df.columns
        else df
    )


def read_parquet(
    spark: SparkSession, schema: StructType | str, *locations: str
) -> DataFrame:
    """Read Parquet files or directories with an explicit schema."""
    return open_scan(
        spark, lambda session: session.read.schema(schema).parquet(*locations)
    )


def write_parquet(
    df: DataFrame, location: str, partition_by: Sequence[str] = ()
) -> None:
    """Write the DataFrame as Parquet to a location that must not already exist."""
    writer = (
        df.write.options(**_EARLY_FLUSH_OPTIONS)
        if _BODY_COLUMN in df.columns
        else df.write
    )
    writer.parquet(location, partitionBy=list(partition_by) or None)
