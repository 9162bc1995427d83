"""Join and union helpers shared across jobs."""

import operator
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, lit, pmod, xxhash64

from almanark.operators.layout import get_shuffle_partitions

# Maximum number of 8-byte digests to broadcast; about 300 MB as a hash table.
MAX_BROADCAST_DIGESTS = 8_000_000

# Prefiltering the history is worthwhile once it is this many times larger than the batch.
_PREFILTER_RATIO = 20

# Maximum number of key values in a scan filter's IN list.
MAX_IN_LIST_KEYS = 1_024


def join_null_safe(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on same-named columns using null-safe equality. Supports inner, left, semi and anti joins."""
    aliases = {name: f"_right_{name}" for name in on}
    conditions = (col(name).eqNullSafe(col(alias)) for name, alias in aliases.items())
    joined_df = left.join(
        right.withColumnsRenamed(aliases), reduce(operator.and_, conditions), how
    )
    return joined_df.drop(*aliases.values())


def join_salted(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    salt_columns: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Perform a null-safe inner, left, semi or anti join, salting the join key to handle skew.

    Rows are salted with a hash of ``salt_columns``. Lookup rows are replicated only for the salts that occur
    with their key, which avoids fanning out rare keys. ``df`` is scanned twice.
    """
    salted_df = df.withColumn(
        "_salt", pmod(xxhash64(*salt_columns), lit(get_shuffle_partitions(df)))
    )
    salted_lookup_df = join_null_safe(
        salted_df.select(*on, "_salt").distinct(), lookup_df, on
    )
    return join_null_safe(salted_df, salted_lookup_df, [*on, "_salt"], how).drop(
        "_salt"
    )


def build_key_filter(
    keys_df: DataFrame, column: str, max_values: int = MAX_IN_LIST_KEYS
) -> Column:
    """Build a predicate that matches every value of ``column`` in ``keys_df``, with possible false positives.

    Uses an IN list for up to ``max_values`` values, so a scan of sorted files skips most non-matching data.
    Above that limit, falls back to a min/max range.
    """
    values = [row[0] for row in keys_df.select(column).distinct().take(max_values + 1)]
    if len(values) > max_values:
        min_key, max_key = keys_df.agg(F.min(column), F.max(column)).first()
        return col(column).between(min_key, max_key) | col(column).isNull()
    in_list = col(column).isin([value for value in values if value is not None])
    return in_list | col(column).isNull() if None in values else in_list


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def should_prefilter(batch_rows: int, history_rows: int) -> bool:
    """Return whether the history is large enough relative to the batch to prefilter in :func:`find_new_keys`."""
    return history_rows > _PREFILTER_RATIO * batch_rows


def find_new_keys(
    batch_df: DataFrame,
    history_df: DataFrame,
    key: str,
    time_column: str,
    batch_rows: int | None = None,
) -> DataFrame:
    """Return each batch ``key`` that is not in the history, with its earliest ``time_column`` value in the batch.

    The anti join is implemented as a single aggregation, so neither side is sorted and partial aggregation
    reduces a hot key to one row per task before the shuffle.

    ``batch_rows`` is a known upper bound on the batch's row count. If it is small relative to the history,
    digests of the batch keys are broadcast to prefilter the history map-side, so only likely matches are
    shuffled. The result is exact either way.
    """
    seen_df = history_df.select(key, lit(True).alias("_seen"))
    can_broadcast = batch_rows is not None and batch_rows <= MAX_BROADCAST_DIGESTS
    if can_broadcast and should_prefilter(batch_rows, seen_df.count()):
        digests_df = broadcast(batch_df.select(xxhash64(key).alias("_digest")))
        seen_df = seen_df.join(digests_df, xxhash64(key) == col("_digest"), "left_semi")
    grouped = union_all([batch_df.select(key, time_column), seen_df]).groupBy(key)
    return (
        grouped.agg(
            F.min(time_column).alias(time_column), count("_seen").alias("_seen")
        )
        .filter("_seen = 0")
        .drop("_seen")
    )
