"""Pivoting from long to wide format."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when


def pivot_max(
    df: DataFrame,
    key_cols: Sequence[str],
    pivot_col: str,
    value_col: str,
    column_codes: Mapping[str, str],
    labels: Sequence[str] = (),
) -> DataFrame:
    """Pivot to one row per key, taking the maximum of each label column and the maximum value for each code.

    ``column_codes`` maps output names to codes in ``pivot_col``. A missing code yields null; an unlisted code adds
    no column, but its key still gets a row. This takes one shuffle, whereas ``GroupedData.pivot`` takes two.
    """
    codes, values = col(pivot_col), col(value_col)
    pivot_exprs = [
        F.max(when(codes == code, values)).alias(name)
        for name, code in column_codes.items()
    ]
    return df.groupBy(*key_cols).agg(
        *(F.max(label).alias(label) for label in labels), *pivot_exprs
    )
