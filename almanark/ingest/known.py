"""A bucketed index of the log's fingerprints, so a small load reads only its potential duplicates.

Fingerprints are bucketed by indicator and date, since duplicate records share both. This only holds for rows
whose content matches their fingerprint; all unverified rows share one bucket that every load reads.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, pmod, when, xxhash64

from almanark.ingest.audits import is_hash_verified
from almanark.ingest.records import as_log_rows
from almanark.sources.folder import Folder
from almanark.sources.table import Table

N_BUCKETS = 4_096

_UNVERIFIED_BUCKET = -1
_VERSION_FILE = "_log_version"


class FingerprintIndex(Table):
    """Index of each log row's ``row_hash`` and bucket (``shelf``). Each commit records the log version it covers."""

    def __init__(self, log: Table, location: str) -> None:
        super().__init__(
            log.spark, location, "shelf int, row_hash string", sorted_by="shelf"
        )
        self.log = log

    def catch_up(self) -> int:
        """Index rows appended by any writer, or rebuild if the log was rewritten. Return the log's version."""
        version = self.log.version()
        indexed_version = self._log_version()
        if version != indexed_version:
            kind = "snapshot" if self.log.base()[0] > indexed_version else "append"
            bucket = (
                when(is_hash_verified(), _bucket_id())
                .otherwise(_UNVERIFIED_BUCKET)
                .alias("shelf")
            )
            entries = self.log.written_since(indexed_version).select(bucket, "row_hash")
            self._store(entries, kind, None, notes={_VERSION_FILE: str(version)})
        return version

    def near(self, records: DataFrame) -> DataFrame:
        """Return candidate fingerprints: a superset of the indexed fingerprints that match the given records."""
        buckets = [
            bucket
            for (bucket,) in as_log_rows(records)
            .select(_bucket_id())
            .distinct()
            .collect()
        ]
        return (
            self.read()
            .filter(f"shelf IN ({', '.join(map(str, [_UNVERIFIED_BUCKET, *buckets]))})")
            .select("row_hash")
        )

    def _log_version(self) -> int:
        folders = self.folders()
        return (
            int(Folder(self.spark, folders[-1]).read_text(_VERSION_FILE))
            if folders
            else 0
        )

    def _store(
        self,
        df: DataFrame,
        kind: str,
        after: int | None,
        partition_by: Sequence[str] = (),
        notes: Mapping[str, str] | None = None,
    ) -> DataFrame:
        """Rebalance and write the rows, keeping each bucket in few files while splitting skewed ones across tasks."""
        notes = notes or {_VERSION_FILE: str(self._log_version())}
        return super()._store(
            df.hint("rebalance", "shelf"), kind, after, partition_by, notes
        )


def _bucket_id() -> Column:
    return pmod(xxhash64("indicator.id", "date"), lit(N_BUCKETS)).cast("int")
