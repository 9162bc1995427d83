"""Read documents, and join decisions computed on narrow projections back to the full rows."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_repeat,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    max_by,
    struct,
    to_json,
    xxhash64,
)

from almanark.operators.bloom import build_bloom_filter, probe_bloom_filter
from almanark.operators.joins import union_all
from almanark.sources.inputs import table_location
from almanark.sources.scratch import materialize

WORD = r"[^\x20\x09-\x0D]+"

# Broadcast limit for entries of a few numeric fields each; about 100 MB as a hash table.
MAX_BROADCAST_ENTRIES = 1_000_000

# Maximum number of keys in a broadcast Bloom filter; a 70 MB bit array.
MAX_SCREENED_KEYS = 40_000_000


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus: ``doc_id``, ``text``, ``source`` and any additional columns."""
    return spark.read.parquet(table_location(data_dir, "documents"))


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels for a subset of documents: ``doc_id`` and ``quality`` (1 for good, 0 for bad)."""
    return spark.read.parquet(table_location(data_dir, "labels"))


def doc_id() -> Column:
    """Return ``doc_id`` cast to bigint, regardless of its stored integer type."""
    return col("doc_id").cast("bigint").alias("doc_id")


def text_or_empty(column: str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return coalesce(col(column), lit(""))


def text_bytes(column: str = "text") -> Column:
    """Return the text as UTF-8 bytes. Python's ``bytes.split`` yields exactly the words matched by ``WORD``."""
    return text_or_empty(column).cast("binary")


def row_key(*extra_columns: str) -> Column:
    """Build a non-null join key that distinguishes rows with the same id by a content hash."""
    return struct(doc_id(), xxhash64(text_or_empty(), *extra_columns).alias("content"))


def broadcast_if_small(rows: DataFrame, n_entries: int) -> DataFrame:
    """Add a broadcast hint if ``n_entries`` is within the limit, to avoid shuffling the text side of a join."""
    return broadcast(rows) if n_entries <= MAX_BROADCAST_ENTRIES else rows


def split_by_candidate_keys(
    rows: DataFrame, decisions: DataFrame, on: list[str]
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those that may match a decision and those that definitely don't, without shuffling them.

    If there are too many decisions to broadcast a Bloom filter, every row is returned as a candidate.
    """
    key_hash = xxhash64(*on).alias("digest")
    keys = materialize(decisions.select(key_hash))
    if keys.count() > MAX_SCREENED_KEYS:
        return rows, rows.limit(0)
    bloom_filter = broadcast(materialize(build_bloom_filter(keys, "digest")))
    probed = probe_bloom_filter(
        rows.select(key_hash, struct("*").alias("row")),
        "digest",
        bloom_filter,
        "suspect",
    )
    return probed.filter("suspect").select("row.*"), probed.filter(
        "NOT suspect"
    ).select("row.*")


def join_decisions(
    rows: DataFrame, decisions: DataFrame, on: list[str], how: str, n_entries: int
) -> DataFrame:
    """Inner- or left-join rows to decisions with ``n_entries`` total entries, minimizing the text shuffled.

    Small decision tables are broadcast. Otherwise only candidates from :func:`split_by_candidate_keys` are shuffled.
    """
    if n_entries <= MAX_BROADCAST_ENTRIES:
        return rows.join(broadcast(decisions), on, how)
    candidates, unmatched = split_by_candidate_keys(rows, decisions, on)
    joined = candidates.join(decisions, on, how)
    return union_all([joined, unmatched]) if how == "left" else joined


def replicate_documents(
    docs: DataFrame, key: Column, decisions: DataFrame
) -> DataFrame:
    """Return the requested number of copies of each document, preserving all columns.

    ``decisions`` has one row per ``key``, with that key's input row count (``n_rows``) and total output row
    count (``copies``). No-op decisions are filtered out before the join.
    """
    changes = materialize(
        decisions.filter("n_rows != 1 OR copies != 1").select("key", "n_rows", "copies")
    )
    n_changes, n_duplicate_keys = changes.agg(
        count("*"), count_if(col("n_rows") > 1)
    ).first()
    rows = docs.select(key.alias("key"), struct("*").alias("row"))
    if n_duplicate_keys:
        candidates, unique = split_by_candidate_keys(
            rows, changes.filter("n_rows > 1"), ["key"]
        )
        rows = unique.union(
            candidates.groupBy("key").agg(max_by("row", xxhash64(to_json("row"))))
        )
    joined = join_decisions(rows, changes, ["key"], "left", n_changes)
    copies = array_repeat(lit(True), coalesce("copies", lit(1)).cast("int"))
    return joined.select("row", explode(copies)).select("row.*")
