"""Exact ranks, running totals and quantiles within groups of any size.

A window sorts each group in one task. Groups too large for that are first cut into slices of their value
range; slices are sorted separately, and each is offset by the weight of the slices before it.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    floor,
    get,
    greatest,
    lit,
    percentile_approx,
    pmod,
    rank,
    when,
    xxhash64,
)

from almanark.operators.joins import join_null_safe
from almanark.sources.scratch import materialize

# The most rows that one task is meant to sort.
SLICE_ROWS = 2_000_000

# A group is halved at most this often, into 16,384 slices.
_MAX_SPLIT_DEPTH = 14


def with_weight_below(
    rows: DataFrame,
    group: Sequence[str],
    value: str,
    weight: str | None = None,
    slice_rows: int = SLICE_ROWS,
) -> DataFrame:
    """Add ``below``, the weight of the group's rows with a strictly smaller value, and the group's ``total``.

    Without a ``weight`` column, rows are counted. The numeric ``value`` must not be null; group keys may be.
    """
    rows = materialize(rows)
    largest = rows.groupBy(*group).count().agg(F.max("count")).first()[0] or 0
    amount = lit(1) if weight is None else col(weight)
    if largest <= slice_rows:
        total = F.sum(amount).over(Window.partitionBy(*group))
        return rows.withColumns(
            {"below": _weight_below_in_partition(group, value, weight), "total": total}
        )

    halvings = min(math.ceil(math.log2(largest / slice_rows)), _MAX_SPLIT_DEPTH)
    sliced = _with_slice(rows, group, value, halvings, slice_rows)
    sizes = sliced.groupBy(*group, "_slice").agg(F.sum(amount).alias("_size"))
    offsets = sizes.select(
        *group,
        "_slice",
        _weight_below_in_partition(group, "_slice", "_size").alias("_offset"),
        F.sum("_size").over(Window.partitionBy(*group)).alias("total"),
    )
    # The rows of an odd slice all tie, so they need not meet in one task however many they are.
    salt = when(col("_slice") % 2 == 1, pmod(xxhash64(*rows.columns), lit(2**halvings)))
    placed = join_null_safe(
        sliced, materialize(offsets), [*group, "_slice"]
    ).withColumn("_salt", salt)
    below = col("_offset") + _weight_below_in_partition(
        [*group, "_slice", "_salt"], value, weight
    )
    return placed.select(*rows.columns, below.alias("below"), "total")


def exact_quantiles(value: str, fractions: Mapping[str, float]) -> list[Column]:
    """Named aggregates that give linearly interpolated quantiles of rows counted by :func:`with_weight_below`."""
    quantiles = []
    for name, fraction in fractions.items():
        position = (col("total") - 1) * fraction
        lower = F.max(when(col("below") <= floor(position), col(value)))
        upper = F.max(when(col("below") <= ceil(position), col(value)))
        quantiles.append((lower + (upper - lower) * F.max(position % 1)).alias(name))
    return quantiles


def _weight_below_in_partition(
    partition: Sequence[str], value: str, weight: str | None
) -> Column:
    ordered = Window.partitionBy(*partition).orderBy(value)
    if weight is None:
        return rank().over(ordered).cast("bigint") - 1
    ties = ordered.rangeBetween(Window.currentRow, Window.currentRow)
    return F.sum(weight).over(ordered) - F.sum(weight).over(ties)


def _with_slice(
    rows: DataFrame, group: Sequence[str], value: str, halvings: int, slice_rows: int
) -> DataFrame:
    """Add ``_slice``, which rises with the value: even between two cuts of the group, odd on a cut.

    Cuts are approximate quantiles, so any very frequent value is one. They only balance the work, but are
    stored because every task, a rerun one too, must see the same cuts. Small groups have none.
    """
    n_slices = 2**halvings
    quantiles = percentile_approx(
        value, [step / n_slices for step in range(1, n_slices)], 4 * n_slices
    )
    stride = greatest(floor(lit(n_slices * slice_rows) / col("_rows")), lit(1))
    cuts = (
        rows.groupBy(*group)
        .agg(count("*").alias("_rows"), quantiles.alias("_cuts"))
        .filter(col("_rows") > slice_rows)
        .select(
            *group,
            F.filter("_cuts", lambda _, index: (index + 1) % stride == 0).alias(
                "_cuts"
            ),
        )
    )
    located = join_null_safe(rows, materialize(cuts), group, "left").withColumn(
        "_passed", lit(0)
    )
    passed = col("_passed")
    # A binary search for the number of cuts below the value, unrolled so that it stays in generated code.
    for step in (2**power for power in reversed(range(halvings))):
        beyond = get("_cuts", passed + (step - 1)) < col(value)
        located = located.withColumn(
            "_passed", when(beyond, passed + step).otherwise(passed)
        )
    on_cut = get("_cuts", passed).eqNullSafe(col(value)).cast("int")
    return located.select(*rows.columns, (2 * passed + on_cut).alias("_slice"))
