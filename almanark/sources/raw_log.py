"""Storage for the raw log table."""

import json
from collections.abc import Sequence
from dataclasses import astuple

from pyspark.sql import DataFrame, SparkSession

from almanark import schemas
from almanark.ingest.new_fields import NewField, evolve_schema, with_fields
from almanark.sources.folder import Folder
from almanark.sources.parquet import read_parquet
from almanark.sources.table import Table

_FIELDS_FILE = "_fields.json"


class RawLog(Table):
    """The raw log table, with optional schema evolution that adds a typed column for each new API field.

    The first append with ``grow`` set enables schema evolution, and it stays enabled for later writers. Each
    write is committed with the current list of added fields, which read as null in older rows. The log is
    rewritten only to widen a field's type, or to backfill fields from payloads that predate schema evolution.
    """

    def __init__(self, spark: SparkSession, location: str, grow: bool = False) -> None:
        super().__init__(spark, location, schemas.RAW_LOG)
        self.grow = grow

    def fields(self) -> list[NewField] | None:
        """Return the fields added as columns, or None if schema evolution has not been enabled."""
        return self._fields_of(self.folders())

    def replace(
        self, df: DataFrame, partition_by: Sequence[str] = (), after: int | None = None
    ) -> DataFrame:
        return self._store(
            df, "snapshot", after, partition_by, _build_metadata_files(self.fields())
        )

    def append(self, df: DataFrame, after: int | None = None) -> DataFrame:
        committed_fields = self.fields()
        if committed_fields is None and not self.grow:
            return super().append(df, after)
        existing_df = self.read()
        df = df.unionByName(existing_df.limit(0), allowMissingColumns=True)
        existing_fields = (
            evolve_schema([], existing_df)
            if committed_fields is None
            else committed_fields
        )
        fields = evolve_schema(existing_fields, df)
        if any(
            committed_fields is None or old.data_type != new.data_type
            for old, new in zip(existing_fields, fields)
        ):
            self._store(
                with_fields(existing_df, fields),
                "snapshot",
                after,
                notes=_build_metadata_files(fields),
            )
            after = self.version()
        return self._store(
            with_fields(df, fields),
            "append",
            after,
            notes=_build_metadata_files(fields),
        )

    def _fields_of(self, folders: Sequence[str]) -> list[NewField] | None:
        if (
            not folders
            or not (
                (latest_folder := Folder(self.spark, folders[-1])) / _FIELDS_FILE
            ).exists()
        ):
            return None
        return [
            NewField(*field)
            for field in json.loads(latest_folder.read_text(_FIELDS_FILE))
        ]

    def _scan(self, folders: Sequence[str]) -> DataFrame:
        df = super()._scan(folders)
        fields = self._fields_of(folders)
        return (
            read_parquet(self.spark, with_fields(df, fields).schema, *folders)
            if fields
            else df
        )


def open_raw_log(
    spark: SparkSession, location: str, history: str | None = None, grow: bool = False
) -> RawLog:
    """Open the raw log at ``location``. A missing log is treated as empty; any other error is raised.

    ``history`` is the path of plain Parquet data used to initialise a new log. The data is referenced in place,
    so adopting a large log needs no copy. Passing the same path again is a no-op; a different path is an error.
    """
    log = RawLog(spark, location, grow)
    if history is None:
        return log
    if not log.exists():
        log.adopt(history)
    elif log.adopted_location() != Folder(spark, history).absolute():
        raise ValueError(f"the log at {log.location} did not start from {history}")
    return log


def _build_metadata_files(fields: Sequence[NewField] | None) -> dict[str, str]:
    return (
        {} if fields is None else {_FIELDS_FILE: json.dumps(list(map(astuple, fields)))}
    )
