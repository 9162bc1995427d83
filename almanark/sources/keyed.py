"""Merge-on-read tables with one row per key, whose update cost scales with the changes, not the table size.

Parquet files are immutable, so a merge writes only its changes, and reads apply them to the latest snapshot.
Pending changes are compacted when too many accumulate. Files are sorted by the first key column, so a lookup
of a few keys reads only a few Parquet pages per file. Key comparisons are null-safe.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from almanark.operators.joins import join_null_safe, build_key_filter, union_all
from almanark.operators.versions import latest_per_key
from almanark.sources.parquet import read_parquet
from almanark.sources.table import MAX_PENDING_WRITES, Table

DELETED_COLUMN = "_deleted"

_SEQUENCE_COLUMN = "_sequence"


class KeyedTable(Table):
    """A table that supports upserts and deletes with last-write-wins semantics.

    With ``version_order``, the row with the highest values in those columns is kept instead, regardless of
    merge order. Rows can then be merged out of order without checking existing data, but cannot be deleted.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        key: Sequence[str],
        schema: StructType | str | None = None,
        version_order: Sequence[str] = (),
        max_pending: int = MAX_PENDING_WRITES,
    ) -> None:
        super().__init__(spark, location, schema, sorted_by=key[0])
        self.key = list(key)
        self.version_order = list(version_order)
        self.max_pending = max_pending

    def read(self) -> DataFrame:
        snapshot, changes = self._parts()
        if changes is None:
            return snapshot
        changed_keys = changes.select(self.key)
        unchanged = join_null_safe(snapshot, changed_keys, self.key, "left_anti")
        # Without a version order, changes always take precedence, so the rows they replace need not be read.
        candidates = (
            _filter_by_keys(snapshot, changed_keys)
            if self.version_order
            else snapshot.limit(0)
        )
        return unchanged.unionByName(self._resolve(candidates, changes))

    def matching(self, keys: DataFrame, key_filter: Column | None = None) -> DataFrame:
        """Return the rows matching ``keys``, which has some or all key columns; only those rows are resolved.

        Lookups of the same keys can share ``key_filter``, the ``build_key_filter`` predicate that prunes their scans.
        """
        snapshot, changes = self._parts()
        if key_filter is None:
            key_filter = (
                build_key_filter(keys, self.sorted_by)
                if self.sorted_by in keys.columns
                else lit(True)
            )
        existing = _filter_by_keys(snapshot.filter(key_filter), keys)
        return (
            existing
            if changes is None
            else self._resolve(
                existing, _filter_by_keys(changes.filter(key_filter), keys)
            )
        )

    def merge(self, changes: DataFrame, after: int | None = None) -> DataFrame:
        """Upsert at most one row per key; a row with ``DELETED_COLUMN`` set to true deletes its key.

        Returns the current rows for the merged keys. Merging is idempotent, so an interrupted job can
        safely be retried.
        """
        if DELETED_COLUMN not in changes.columns:
            changes = changes.withColumn(DELETED_COLUMN, lit(False))
        elif self.version_order:
            raise ValueError("rows can't be deleted from a table with a version order")
        if not (version := self.version() if after is None else after):
            return self.replace(_get_upserts(changes), after=version)
        written = super().append(
            changes.withColumn(_SEQUENCE_COLUMN, lit(version).cast("long")), version
        )
        self.consolidate(self.max_pending)
        return (
            self.matching(written.select(self.key))
            if self.version_order
            else _get_upserts(written)
        )

    def append(self, df: DataFrame, after: int | None = None) -> DataFrame:
        """Upsert the rows into the table."""
        return self.merge(df, after)

    def _parts(self) -> tuple[DataFrame, DataFrame | None]:
        """Return the latest snapshot and the changes written after it (None if there are none)."""
        folders = self.folders()
        snapshot = self._scan(folders[:1])
        if len(folders) < 2:
            return snapshot, None
        change_schema = (
            StructType(list(snapshot.schema))
            .add(DELETED_COLUMN, "boolean")
            .add(_SEQUENCE_COLUMN, "long")
        )
        return snapshot, read_parquet(self.spark, change_schema, *folders[1:])

    def _folded(self, appended_folders: Sequence[str]) -> DataFrame:
        return latest_per_key(
            self._parts()[1], self.key, self.version_order or [_SEQUENCE_COLUMN]
        )

    def _resolve(self, existing: DataFrame, changes: DataFrame) -> DataFrame:
        candidates = union_all(
            [existing.withColumn(DELETED_COLUMN, lit(False)), changes]
        )
        return _get_upserts(
            latest_per_key(
                candidates, self.key, self.version_order or [_SEQUENCE_COLUMN]
            )
        )


def _filter_by_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    return join_null_safe(df, keys, keys.columns, "left_semi")


def _get_upserts(changes: DataFrame) -> DataFrame:
    return changes.filter(~col(DELETED_COLUMN)).drop(DELETED_COLUMN, _SEQUENCE_COLUMN)
