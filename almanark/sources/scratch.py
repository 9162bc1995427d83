"""Temporary storage in the cluster's shared checkpoint directory.

Intermediate results are written there as Parquet. This truncates their lineage, survives executor loss,
and gives Spark accurate size statistics for deciding whether to broadcast them in a join.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from almanark.sources.folder import ManagedFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_application_folders: dict[tuple[str, str], ManagedFolder] = {}
_scope_folder: ContextVar[ManagedFolder | None] = ContextVar(
    "scratch_scope", default=None
)


def scratch_location(spark: SparkSession, prefix: str) -> str:
    """Return a unique temporary path, valid until the enclosing :func:`scratch_scope` or the application exits."""
    parent = _scope_folder.get() or _get_application_folder(spark)
    return f"{parent.location}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly write the DataFrame to scratch storage and read it back, so it is computed only once."""
    location = scratch_location(rows.sparkSession, "rows")
    rows.write.parquet(location)
    return rows.sparkSession.read.schema(rows.schema).parquet(location)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch data on exit, so long-running streams don't accumulate it."""
    folder = ManagedFolder(spark, scratch_location(spark, "scope"))
    token = _scope_folder.set(folder)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        folder.remove()


def _get_application_folder(spark: SparkSession) -> ManagedFolder:
    root = _get_shared_root(spark)
    key = (spark.sparkContext.applicationId, root)
    if key not in _application_folders:
        folder = ManagedFolder(spark, f"{root}/almanark-{uuid.uuid4().hex}")
        folder.remove_at_exit()
        _application_folders[key] = folder
    return _application_folders[key]


def _get_shared_root(spark: SparkSession) -> str:
    root = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root.rstrip("/")
    if spark.sparkContext.master.split("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    return tempfile.gettempdir()
