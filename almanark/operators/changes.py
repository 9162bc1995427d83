"""Row-level change detection between table snapshots."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from almanark.operators.joins import union_all


def compare_rows(
    before_df: DataFrame, after_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Diff two snapshots of a table, returning one row per key. Keys must be unique within each snapshot.

    ``before`` and ``after`` are structs of the non-key columns, null where the key is absent, and ``action``
    is ``insert``, ``delete``, ``update`` or ``keep``. Key and value comparisons are null-safe.
    """
    values = struct(*(name for name in before_df.columns if name not in key))
    snapshots = [
        before_df.select(*key, values.alias("before")),
        after_df.select(*key, values.alias("after")),
    ]
    paired_df = (
        union_all(snapshots)
        .groupBy(*key)
        .agg(*(F.max(side).alias(side) for side in ("before", "after")))
    )
    action = (
        when(col("before").isNull(), "insert")
        .when(col("after").isNull(), "delete")
        .when(col("before") == col("after"), "keep")
        .otherwise("update")
    )
    return paired_df.withColumn("action", action)
