"""Deduplication of versioned rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct


def latest_per_key(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by ``order_cols``, breaking ties on the remaining columns. Nulls sort lowest.

    Using an aggregation reduces each key to one row per task before the shuffle, however many versions
    the key has, and also works on streaming DataFrames.
    """
    other_cols = [
        name for name in df.columns if name not in key_cols and name not in order_cols
    ]
    latest_df = df.groupBy(*key_cols).agg(
        F.max(struct(*order_cols, *other_cols)).alias("_winner")
    )
    return latest_df.select(*key_cols, "_winner.*").select(df.columns)
