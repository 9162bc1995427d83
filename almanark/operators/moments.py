"""Single-pass means, covariances and correlations; only fixed-size results are collected to the driver."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    covar_pop,
    greatest,
    least,
    lit,
    posexplode,
    stddev_pop,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from almanark.functions.arithmetic import clip, varies


@dataclass(frozen=True)
class Moments:
    """Column means, population standard deviations and correlations. Constant columns have correlation 0."""

    mean: np.ndarray
    deviation: np.ndarray
    correlation: np.ndarray


def compute_moments(df: DataFrame, columns: Sequence[str]) -> Moments:
    """Compute the moments of ``columns`` over rows where all are non-null, or zeros if there are no such rows."""
    non_null_df = df.select(*columns).dropna()
    scales = np.ones(len(columns))
    mean, covariance = _mean_and_covariance(non_null_df)
    if not np.isfinite(covariance).all():
        # Some values overflow when squared, so scale each column by its maximum absolute value and recompute.
        scales = np.maximum(
            non_null_df.agg(*(F.max(F.abs(name)) for name in columns)).first(), 1.0
        )
        scaled_cols = {
            name: col(name) / scale
            for name, scale in zip(columns, scales.tolist(), strict=True)
        }
        mean, covariance = _mean_and_covariance(non_null_df.withColumns(scaled_cols))
    stddev = np.sqrt(np.diag(covariance))
    divisor = np.where(stddev > 0, stddev, np.inf)
    return Moments(
        mean * scales, stddev * scales, covariance / divisor[:, None] / divisor[None, :]
    )


def _mean_and_covariance(df: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    columns = df.columns
    upper = np.triu_indices(len(columns))
    has_variance, means, upper_covariances = df.agg(
        array(*map(varies, columns)),
        array(*(zeroifnull(avg(name)) for name in columns)),
        array(
            *(
                zeroifnull(covar_pop(columns[i], columns[j]))
                for i, j in zip(*upper, strict=True)
            )
        ),
    ).first()
    covariance = np.zeros((len(columns), len(columns)))
    covariance[upper] = covariance.T[upper] = upper_covariances
    is_constant = [not flag for flag in has_variance]
    covariance[is_constant, :] = covariance[:, is_constant] = 0
    return np.array(means), covariance


def pairwise_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the Pearson ``correlation`` of each column pair over the ``n_pairs`` rows where both are non-null.

    The correlation is null if either column is constant on those rows. Each column is aggregated against the
    next half of the column list, wrapping around at the end. This covers every pair without needing a separate
    aggregate or row per pair.
    """
    n_cols = len(columns)
    offsets = range(1, n_cols // 2 + 1)
    exploded = df.select(array(*columns).alias("values")).select(
        "values", posexplode("values").alias("seat", "x")
    )
    y_cols = {
        f"y{offset}": col("values")[(col("seat") + offset) % n_cols]
        for offset in offsets
    }
    paired = exploded.filter(col("x").isNotNull()).withColumns(y_cols).drop("values")
    all_positions = df.sparkSession.range(n_cols, numPartitions=1).select(
        col("id").cast("int").alias("seat")
    )

    def build_pair_stats(y: Column) -> Column:
        x = when(y.isNotNull(), col("x"))
        correlation = try_divide(
            covar_pop(x, y), when(varies(x) & varies(y), stddev_pop(x) * stddev_pop(y))
        )
        return struct(
            count(y).alias("n_pairs"), clip(correlation, -1.0, 1.0).alias("correlation")
        )

    pair_stats = (
        paired.unionByName(all_positions, allowMissingColumns=True)
        .groupBy("seat")
        .agg(
            array(*(build_pair_stats(col(name)) for name in y_cols)).alias("summaries")
        )
        .select("seat", posexplode("summaries").alias("index", "summary"))
        .withColumn("partner", (col("seat") + col("index") + 1) % n_cols)
    )
    # With an even number of columns, pairs at offset n_cols / 2 appear twice, so deduplicate them.
    unique_pairs = pair_stats.filter(
        (2 * (col("index") + 1) < n_cols) | (col("seat") < col("partner"))
    )
    pair = [
        lit(list(columns))[col(position_col)] for position_col in ("seat", "partner")
    ]
    return unique_pairs.select(
        least(*pair).alias("column_a"), greatest(*pair).alias("column_b"), "summary.*"
    )
