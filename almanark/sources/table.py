"""Parquet tables with atomic writes.

Overwriting a Parquet folder deletes the old rows before the new ones exist, and an interrupted append leaves
partial output. Each write is therefore staged in a pending folder, claims the next version in ``_commits``,
and is only then renamed to its final path. Readers scan the latest snapshot and subsequent appends.
Concurrency control is optimistic: if two writers start from the same version, the second to commit fails.
Nothing is ever deleted: :meth:`Table.unused_folders` lists what a retention policy may remove.
"""

import re
import uuid
from collections.abc import Mapping, Sequence

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from almanark.sources.folder import Folder
from almanark.sources.literals import create_literal_df
from almanark.sources.parquet import read_parquet, write_parquet

MAX_PENDING_WRITES = 64

_COMMITS_FOLDER = "_commits"
_PENDING_PREFIX = "pending-"
_LINK_FILE = "_location"

# A "snapshot" or "link" commit starts a new base; a "fold" compacts all appends since that base.
_FOLDER_NAME_PATTERN = re.compile(
    r"(?P<number>\d{10})-(?P<kind>snapshot|link|fold|append)-[0-9a-f]+"
)
_BASE_KINDS = ("snapshot", "link")


class ConcurrentWriteError(RuntimeError):
    """Raised when another writer modified the table first. The failed write is not committed."""


class Table:
    """A table that supports overwrite and append. With a declared schema, a missing table reads as empty.

    If ``sorted_by`` is given, each file is sorted by that column to enable data skipping when filtering on it.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: StructType | str | None = None,
        sorted_by: str | None = None,
    ) -> None:
        self.spark = spark
        self.schema = schema
        self.sorted_by = sorted_by
        self._folder = Folder(spark, location)
        self._markers = self._folder / _COMMITS_FOLDER
        self.location = self._folder.location

    def exists(self) -> bool:
        return bool(self._commits())

    def version(self) -> int:
        """Return the latest committed version, or 0 if there are no commits."""
        return max(map(_number, self._commits()), default=0)

    def read(self) -> DataFrame:
        """Read the currently committed rows. Later writes don't affect the returned DataFrame."""
        return self._scan(self.folders())

    def written_since(self, version: int) -> DataFrame:
        """Read the rows appended after ``version``. May include older rows if the table was rewritten since."""
        newer_commits = (
            name for name in self._current_commits() if _number(name) > version
        )
        return self._scan([self._data_location(name) for name in newer_commits])

    def replace(
        self, df: DataFrame, partition_by: Sequence[str] = (), after: int | None = None
    ) -> DataFrame:
        """Overwrite the table and return the written rows. See :meth:`append` for ``after``."""
        return self._store(df, "snapshot", after, partition_by)

    def append(self, df: DataFrame, after: int | None = None) -> DataFrame:
        """Append to the table, creating it if needed, and return the written rows.

        If ``df`` was derived from this table, pass the version that was read as ``after``. The append then raises
        :class:`ConcurrentWriteError` if the table has changed since.
        """
        return self._store(df, "append", after)

    def consolidate(self, max_pending: int = MAX_PENDING_WRITES) -> None:
        """Compact the table if it has more than ``max_pending`` data folders.

        The snapshot is rewritten only once the appends reach half its size. Until then only the appends are
        compacted, so the cost scales with the appended data rather than the table size.
        """
        version, folders = self.version(), self.folders()
        if len(folders) <= max_pending:
            return
        base_size, *append_sizes = (
            Folder(self.spark, folder).size() for folder in folders
        )
        if max_pending > 1 and self.base()[1] and 2 * sum(append_sizes) < base_size:
            self._store(self._folded(folders[1:]), "fold", version)
        else:
            self.replace(self.read(), after=version)

    def adopt(self, parquet_location: str) -> None:
        """Initialize the table as a writable shallow clone of existing Parquet data, which is never modified."""
        source = Folder(self.spark, parquet_location)
        if not source.exists():
            raise FileNotFoundError(parquet_location)
        if self.exists():
            raise FileExistsError(f"{self.location} already holds a table")
        name = self._new_name("link")
        (self._folder / f"{_PENDING_PREFIX}{name}").write_text(
            _LINK_FILE, source.absolute()
        )
        self._commit(name)

    def adopted_location(self) -> str | None:
        """Return the location of the Parquet data the table was cloned from, if any."""
        links = [
            name for name in self._commits()[:1] if _parse_folder_kind(name) == "link"
        ]
        return self._data_location(links[0]) if links else None

    def folders(self) -> list[str]:
        """List the plain Parquet folders in the current version, for use by other tools."""
        return [self._data_location(name) for name in self._current_commits()]

    def size(self) -> int:
        """Return the size of the current version's files in bytes."""
        return sum(Folder(self.spark, folder).size() for folder in self.folders())

    def base(self) -> tuple[int, str | None]:
        """Return the version and location of the base snapshot, or ``(0, None)`` if there is none."""
        base_commits = [
            name
            for name in self._current_commits()
            if _parse_folder_kind(name) in _BASE_KINDS
        ]
        return (
            (_number(base_commits[0]), self._data_location(base_commits[0]))
            if base_commits
            else (0, None)
        )

    def appends_after(self, version: int) -> str:
        """Return a glob pattern matching appends committed after ``version``, including future ones."""
        digits = f"{version:010d}"
        newer_prefixes = (
            f"{digits[:i]}[{int(digit) + 1}-9]"
            for i, digit in enumerate(digits)
            if digit != "9"
        )
        return f"{self.location}/{{{','.join(newer_prefixes)}}}*-append-*"

    def unused_folders(self) -> list[str]:
        """List the folders of superseded versions and uncommitted writes.

        Remove them only while no job is using the table and after every stream reading it has caught up.
        """
        active_commits = set(self._current_commits())
        folder_names = (
            name
            for name in self._folder.names()
            if _FOLDER_NAME_PATTERN.fullmatch(name.removeprefix(_PENDING_PREFIX))
        )
        return [
            f"{self.location}/{name}"
            for name in folder_names
            if name not in active_commits and "-link-" not in name
        ]

    def _store(
        self,
        df: DataFrame,
        kind: str,
        after: int | None,
        partition_by: Sequence[str] = (),
        notes: Mapping[str, str] | None = None,
    ) -> DataFrame:
        """Write and commit a data folder. ``notes`` holds small sidecar files committed with the data."""
        name = self._new_name(kind)
        pending_folder = self._folder / f"{_PENDING_PREFIX}{name}"
        output_df = df.sortWithinPartitions(self.sorted_by) if self.sorted_by else df
        write_parquet(output_df, pending_folder.location, partition_by)
        for filename, text in (notes or {}).items():
            pending_folder.write_text(filename, text)
        if after is not None and after != self.version():
            raise ConcurrentWriteError(
                f"{self.location} has changed since version {after}"
            )
        self._commit(name)
        return read_parquet(self.spark, df.schema, f"{self.location}/{name}")

    def _commit(self, name: str) -> None:
        marker = f"{_number(name):010d}"
        try:
            self._markers.write_text(marker, name)
        except Py4JJavaError as error:
            if (self._markers / marker).exists():
                raise ConcurrentWriteError(
                    f"another writer took version {_number(name)} of {self.location}"
                ) from error
            raise
        self._folder.rename(f"{_PENDING_PREFIX}{name}", name)

    def _new_name(self, kind: str) -> str:
        self._refuse_foreign_files(self._folder.names())
        last_claimed_version = max(
            (
                int(marker[:10])
                for marker in self._markers.names()
                if marker[:10].isdigit()
            ),
            default=0,
        )
        return f"{last_claimed_version + 1:010d}-{kind}-{uuid.uuid4().hex[:12]}"

    def _commits(self) -> list[str]:
        """List completed commits. Renames may be non-atomic, so a commit counts once its pending folder is gone."""
        names = self._folder.names()
        self._refuse_foreign_files(names)
        pending_names = {
            name.removeprefix(_PENDING_PREFIX)
            for name in names
            if name.startswith(_PENDING_PREFIX)
        }
        return [
            name
            for name in names
            if _FOLDER_NAME_PATTERN.fullmatch(name) and name not in pending_names
        ]

    def _current_commits(self) -> list[str]:
        active_commits = []
        for name in self._commits():
            if _parse_folder_kind(name) != "append":
                active_commits = [
                    commit
                    for commit in active_commits
                    if _parse_folder_kind(name) == "fold"
                    and _parse_folder_kind(commit) in _BASE_KINDS
                ]
            active_commits.append(name)
        return active_commits

    def _refuse_foreign_files(self, names: Sequence[str]) -> None:
        data_entries = [
            name for name in names if not name.startswith(("_", ".", _PENDING_PREFIX))
        ]
        if data_entries and _COMMITS_FOLDER not in names:
            raise ValueError(
                f"{self.location} holds {data_entries[0]}, so it is neither a table nor empty"
            )

    def _data_location(self, name: str) -> str:
        if _parse_folder_kind(name) == "link":
            return (self._folder / name).read_text(_LINK_FILE)
        return f"{self.location}/{name}"

    def _folded(self, append_folders: Sequence[str]) -> DataFrame:
        return self._scan(append_folders)

    def _scan(self, folders: Sequence[str]) -> DataFrame:
        if self.schema is None:
            if not folders:
                raise FileNotFoundError(f"no table at {self.location}")
            return self.spark.read.parquet(*folders)
        if not folders:
            return create_literal_df(self.spark, [], self.schema)
        return read_parquet(self.spark, self.schema, *folders)


def list_tables(spark: SparkSession, location: str) -> list[str]:
    """List the names of the tables directly under a location."""
    parent = Folder(spark, location)
    candidates = (
        name for name in parent.names() if (parent / name / _COMMITS_FOLDER).exists()
    )
    return [
        name
        for name in candidates
        if Table(spark, f"{parent.location}/{name}").exists()
    ]


def _parse_folder_kind(folder_name: str) -> str:
    return _FOLDER_NAME_PATTERN.fullmatch(folder_name)["kind"]


def _number(folder_name: str) -> int:
    return int(_FOLDER_NAME_PATTERN.fullmatch(folder_name)["number"])
