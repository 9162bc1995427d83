"""Prefix sums and consecutive ranks within groups that may be heavily skewed.

Each group is split into ordered buckets, about one per shuffle partition. Buckets are sorted independently and
offset by the total of the preceding buckets, so the group-level window only processes one row per bucket.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    expr,
    floor,
    get,
    lit,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from almanark.operators.layout import get_shuffle_partitions


def with_prefix_sum(
    rows: DataFrame,
    group_by: Sequence[str],
    bucket: Column,
    order_by: Sequence[Column | str],
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add ``output_col``, the exclusive prefix sum of ``value`` per group, ordered by ``bucket`` then ``order_by``.

    Tied rows are accumulated one at a time. Group keys may be null. The input is read twice, so materialize it first.
    """
    bucketed = rows.withColumn("_section", struct(*group_by, bucket.alias("_number")))
    totals = bucketed.groupBy("_section").agg(F.sum(value).alias("_total"))
    group_window = Window.partitionBy(
        *(col("_section")[name] for name in group_by)
    ).orderBy("_section")
    offsets = totals.select(
        "_section",
        (F.sum("_total").over(group_window) - col("_total")).alias("_offset"),
    )
    bucket_window = (
        Window.partitionBy("_section")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    prefix_sum = col("_offset") + F.sum(value).over(bucket_window) - value
    return bucketed.join(offsets, "_section").select(
        *rows.columns, prefix_sum.alias(output_col)
    )


def with_rank(
    rows: DataFrame,
    group_by: Sequence[str],
    key_cols: Sequence[str],
    output_col: str,
    priority: Column | None = None,
) -> DataFrame:
    """Number each group's rows from 0, in a pseudorandom order determined by a hash of ``key_cols``.

    Rows with a lower ``priority`` come first; it should have low cardinality.
    """
    sort_key = deterministic_uniform(*key_cols)
    bucket = floor(sort_key * get_shuffle_partitions(rows))
    if priority is not None:
        bucket = struct(priority.alias("priority"), bucket.alias("part"))
    return with_prefix_sum(
        rows, group_by, bucket, [sort_key, *key_cols], lit(1), output_col
    )


def deterministic_uniform(*columns: Column | str) -> Column:
    """Hash the columns to a pseudorandom number in [0, 1), so that task retries produce the same value."""
    return shiftrightunsigned(xxhash64(*columns), 11) / float(2**53)


def quantile_boundaries(rows: DataFrame, value: Column, n_buckets: int) -> list[float]:
    """Return ascending boundaries that split the rows into buckets of roughly equal size."""
    probabilities = [i / n_buckets for i in range(n_buckets)]
    return sorted(
        set(
            rows.select(value.alias("value")).approxQuantile(
                "value", probabilities, 0.1 / n_buckets
            )
        )
    )


def bucket_index(value: Column, boundaries: Sequence[int] | Sequence[float]) -> Column:
    """Count the ascending ``boundaries`` that are less than or equal to ``value``, using binary search."""
    if not boundaries:
        return lit(0)
    suffix = "D" if isinstance(boundaries[0], float) else "L"
    boundary_array = expr(
        f"array({', '.join(f'{boundary!r}{suffix}' for boundary in boundaries)})"
    )
    steps = lit([2**power for power in reversed(range(len(boundaries).bit_length()))])

    def advance_index(index: Column, step: Column) -> Column:
        return when(
            get(boundary_array, index + step - 1) <= value, index + step
        ).otherwise(index)

    return aggregate(steps, lit(0), advance_index)
