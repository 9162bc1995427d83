"""Helpers for reading tables as streams and running streaming jobs.

No job sets a watermark, because old years and pages can arrive at any time and late data must not be dropped.
Every batch handler is idempotent, so jobs resume from their checkpoints without data loss or duplicates.
"""

import json
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from almanark.operators.joins import union_all
from almanark.session import settings
from almanark.sources.folder import Folder
from almanark.sources.parquet import open_scan
from almanark.sources.scratch import scratch_scope
from almanark.sources.table import Table

_START_FILE = "_start.json"

# State grows with the number of keys, so keep it on disk in RocksDB and use changelog checkpointing.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Handlers run as batch jobs and inherit these settings from the original session. Streaming disables
# adaptive query execution, but the handlers' joins rely on it to handle skewed keys.
_BATCH_SETTINGS = ("spark.sql.adaptive.enabled", "spark.sql.shuffle.partitions")


def stream_parquet(
    spark: SparkSession,
    location: str,
    schema: StructType | str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a Parquet file or a folder of incoming Parquet files as a stream with the given schema."""
    # Spark requires a plain path to be a directory, but a glob pattern can also match a single file.
    parent, separator, name = str(location).rstrip("/").rpartition("/")
    pattern = f"{parent}{separator}{{{name}}}"
    options = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    return open_scan(
        spark,
        lambda session: session.readStream.schema(schema)
        .options(**options)
        .parquet(pattern),
    )


def stream_table(
    table: Table, state_location: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream an append-only table: its rows when the job first starts, then every committed append.

    The initial snapshot is recorded in ``state_location``, so later compactions don't cause rows to be replayed.
    """
    state_folder = Folder(table.spark, state_location)
    if not (state_folder / _START_FILE).exists():
        temp_name = f"_{uuid.uuid4().hex}"
        state_folder.write_text(temp_name, json.dumps(table.base()))
        state_folder.rename(temp_name, _START_FILE)
    version, snapshot_location = json.loads(state_folder.read_text(_START_FILE))
    locations = filter(None, [table.appends_after(version), snapshot_location])
    return union_all(
        stream_parquet(table.spark, location, table.schema, files_per_batch)
        for location in locations
    )


def start_job(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame], None],
    state_location: str,
    interval: str | None,
) -> StreamingQuery:
    """Start a streaming query that passes each micro-batch of new or updated rows to ``process_batch``.

    With an ``interval`` such as ``"1 minute"`` the query runs until stopped; without one it processes all available
    data and terminates. State settings already configured on the session take precedence over the defaults.
    """
    spark = stream_df.sparkSession
    # Each partition has its own state store and is never coalesced, so default to one partition per core.
    defaults = {
        **_STATE_SETTINGS,
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism),
    }
    session_settings = spark.conf.getAll
    batch_settings = {key: spark.conf.get(key) for key in _BATCH_SETTINGS}

    def run_batch(batch_df: DataFrame, _batch_id: int) -> None:
        with scratch_scope(spark), settings(batch_df.sparkSession, batch_settings):
            process_batch(batch_df)

    writer = stream_df.writeStream.foreachBatch(run_batch).outputMode("update")
    writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    with settings(
        spark,
        {key: value for key, value in defaults.items() if key not in session_settings},
    ):
        return writer.start(checkpointLocation=f"{state_location}/checkpoint")
