"""Select the latest raw log rows, as seen by a loader with a bounded lookback window."""

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    substring,
    timestamp_micros,
    unix_micros,
)

DEFAULT_LOOKBACK = 300_000

# A three-digit hex prefix splits a load's fingerprints into 4,096 buckets.
_PREFIX_LENGTH = 3


def get_latest_rows(raw: DataFrame, limit: int = DEFAULT_LOOKBACK) -> DataFrame:
    """Return ``row_hash`` and ``inserted_at`` for the latest ``limit`` rows, breaking ties by ascending fingerprint.

    A plain sort and limit would send ``limit`` rows from every input split to a single task. Instead, row counts
    narrow the cutoff down to a load, then a fingerprint prefix, then a single fingerprint, and a filter selects
    all rows before that cutoff.
    """
    rows = raw.select("row_hash", "inserted_at")
    row_hash = col("row_hash")
    inserted_at = col("inserted_at")
    load_bucket = _find_boundary_bucket(rows, -unix_micros(inserted_at), limit)
    if load_bucket is None:
        return rows
    cutoff_time = timestamp_micros(lit(-load_bucket.band))
    cutoff_load_rows = rows.filter(inserted_at == cutoff_time)

    prefix = substring(row_hash, 1, _PREFIX_LENGTH)
    prefix_bucket = _find_boundary_bucket(cutoff_load_rows, prefix, load_bucket.wanted)
    hash_bucket = _find_boundary_bucket(
        cutoff_load_rows.filter(prefix == prefix_bucket.band),
        row_hash,
        prefix_bucket.wanted,
    )

    before_cutoff = rows.filter(
        (inserted_at > cutoff_time)
        | ((inserted_at == cutoff_time) & (row_hash < hash_bucket.band))
    )
    # Rows at the cutoff are exact duplicates, so generate as many copies as fit within the limit.
    at_cutoff = raw.sparkSession.range(hash_bucket.wanted).select(
        lit(hash_bucket.band), cutoff_time
    )
    return before_cutoff.union(at_cutoff)


def _find_boundary_bucket(df: DataFrame, bucket_key: Column, limit: int) -> Row | None:
    """Return the first bucket (``band``) to overflow the limit and how many of its rows fit (``wanted``), or None."""
    bucket_sizes = (
        df.groupBy(bucket_key.alias("band"))
        .agg(count("*").alias("size"))
        .orderBy("band")
        .limit(limit + 1)
    )
    n_preceding = F.sum("size").over(Window.orderBy("band")) - col("size")
    buckets = bucket_sizes.withColumn("wanted", limit - n_preceding)
    return buckets.filter(col("wanted").between(0, col("size") - 1)).first()
