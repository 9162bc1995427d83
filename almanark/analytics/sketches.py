"""Approximate aggregations using fixed-size sketches, for logs too large to count exactly on every run."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    map_from_arrays,
    percentile_approx,
    substring,
    timestamp_add,
    trunc,
    unix_seconds,
    when,
    xxhash64,
)

from almanark.models.staging import flatten
from almanark.schemas import OBSERVATION_KEY

# 16,384 HyperLogLog registers give a standard error of 0.8% in about 16 kB.
_REGISTER_BITS = 14

# The relative rank error of approximate quantiles is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1_000


def monthly_sketches(raw: DataFrame) -> DataFrame:
    """Count valid rows and build HyperLogLog sketches of their countries and observations per UTC load month."""
    load_time_utc = timestamp_add(
        "SECOND", unix_seconds("inserted_at"), lit("1970-01-01").cast("timestamp_ntz")
    )
    by_month = flatten(raw).groupBy(
        trunc(load_time_utc.cast("date"), "month").alias("month")
    )
    sketches = by_month.agg(
        count("*").alias("n_rows"),
        hll_sketch_agg("pays_code", _REGISTER_BITS).alias("countries"),
        hll_sketch_agg(xxhash64(*OBSERVATION_KEY), _REGISTER_BITS).alias(
            "observations"
        ),
    )
    load_month = substring(col("month").cast("string"), 1, 7).alias("load_month")
    return sketches.select(load_month, "n_rows", "countries", "observations")


def distinct_counts(sketches: DataFrame) -> DataFrame:
    """Estimate monthly and cumulative distinct counts. Sketches are merged by month, so new loads can be appended."""
    by_month = sketches.groupBy("load_month").agg(
        F.sum("n_rows").alias("n_rows"),
        hll_union_agg("countries").alias("countries"),
        hll_union_agg("observations").alias("observations"),
    )
    # This window is unpartitioned, but its input has only one row per calendar month.
    cumulative_sketch = hll_union_agg("observations").over(Window.orderBy("load_month"))
    return by_month.select(
        "load_month",
        "n_rows",
        hll_sketch_estimate("countries").alias("approx_countries"),
        hll_sketch_estimate("observations").alias("approx_observations"),
        hll_sketch_estimate(cumulative_sketch).alias("approx_observations_to_date"),
    )


def value_quantiles(
    panel: DataFrame, percentiles: Sequence[int] = (1, 25, 50, 75, 99)
) -> DataFrame:
    """Estimate each indicator's quantiles over all countries and years; every estimate is an observed value."""
    estimates = percentile_approx(
        "valeur", [percentile / 100 for percentile in percentiles], _QUANTILE_ACCURACY
    )
    return (
        panel.filter(col("valeur").isNotNull())
        .groupBy("indicateur_code")
        .agg(
            count("*").alias("n_values"),
            map_from_arrays(lit(list(percentiles)), estimates).alias("found"),
        )
        .select(
            "indicateur_code", "n_values", explode("found").alias("percent", "estimate")
        )
        .select("indicateur_code", "percent", "n_values", "estimate")
    )


def heavy_hitter_countries(raw: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find country codes with at least ``min_share`` of the log's rows; memory use depends only on ``min_share``.

    A frequent-items sketch returns at most ``2 / min_share`` candidates with no false negatives. A second
    pass counts each candidate, combining all other codes into one group.
    """
    code = col("countryiso3code")
    codes = raw.select(code).dropna()
    candidates = codes.freqItems(["countryiso3code"], min_share / 2).first()[0]
    counts = codes.groupBy(
        when(code.isin(candidates), code).alias("countryiso3code")
    ).count()
    counts_with_total = counts.select(
        code,
        col("count").alias("approx_rows"),
        counts.agg(F.sum("count")).scalar().alias("total_rows"),
    )
    # Allow a small tolerance so rounding does not exclude a code that is exactly at the threshold.
    return counts_with_total.filter(
        code.isNotNull() & (col("approx_rows") >= 0.999 * min_share * col("total_rows"))
    )
