"""Time series analytics, where a series is the panel rows for one country and indicator.

All analyses take the panel, which has at most one row per series and four-digit year. Window partitions
therefore stay small regardless of skew in the raw log.
"""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    explode,
    lag,
    lead,
    max_by,
    median,
    min_by,
    regr_intercept,
    regr_slope,
    row_number,
    sequence,
    try_divide,
    when,
)

from almanark.functions.arithmetic import percent_change
from almanark.operators.joins import join_null_safe
from almanark.schemas import SERIES_KEY
from almanark.sources.scratch import materialize


def yearly_growth(panel: DataFrame) -> DataFrame:
    """Compute growth from the series' previous row; absent years are skipped, but a null previous value gives null."""
    lagged = panel.select(
        *SERIES_KEY,
        "annee",
        "valeur",
        lag("annee").over(_series_window()).alias("previous_annee"),
        lag("valeur").over(_series_window()).alias("previous_valeur"),
    )
    return _drop_null_values(lagged).withColumn(
        "growth_pct", percent_change(col("valeur"), col("previous_valeur"))
    )


def latest_values(panel: DataFrame) -> DataFrame:
    """Return each series' latest non-null value and how many years it lags the indicator's latest year."""
    latest = materialize(
        _drop_null_values(panel)
        .groupBy(*SERIES_KEY)
        .agg(F.max("annee").alias("annee"), max_by("valeur", "annee").alias("valeur"))
    )
    max_year_by_indicator = latest.groupBy("indicateur_code").agg(
        F.max("annee").alias("newest")
    )
    return join_null_safe(
        latest, materialize(max_year_by_indicator), ["indicateur_code"]
    ).select(*latest.columns, (col("newest") - col("annee")).alias("years_behind"))


def gaps(panel: DataFrame) -> DataFrame:
    """Find gaps between consecutive non-null values, counting null rows and absent years separately."""
    numbered = _drop_null_values(
        panel.withColumn("row", row_number().over(_series_window()).cast("bigint"))
    )
    intervals = numbered.select(
        *SERIES_KEY,
        (lag("annee").over(_series_window()) + 1).alias("gap_start"),
        (col("annee") - 1).alias("gap_end"),
        (col("row") - lag("row").over(_series_window()) - 1).alias("n_null"),
    )
    gap_length = col("gap_end") - col("gap_start") + 1
    return intervals.filter(gap_length > 0).withColumn(
        "n_absent", gap_length - col("n_null")
    )


def fill_gaps(panel: DataFrame) -> DataFrame:
    """Return every year from a series' first value to its last, both forward-filled and linearly interpolated."""
    segments = _drop_null_values(panel).select(
        *SERIES_KEY,
        "valeur",
        col("annee").alias("start"),
        coalesce(lead("annee").over(_series_window()), col("annee") + 1).alias("end"),
        lead("valeur").over(_series_window()).alias("end_valeur"),
    )
    value = col("valeur")
    start = col("start")
    end = col("end")
    is_observed = col("annee") == start
    interpolated = value + (col("end_valeur") - value) * (col("annee") - start) / (
        end - start
    )
    return segments.withColumn("annee", explode(sequence(start, end - 1))).select(
        *SERIES_KEY,
        "annee",
        is_observed.alias("observed"),
        value.alias("carried"),
        when(is_observed, value).otherwise(interpolated).alias("interpolated"),
    )


def rolling_stats(panel: DataFrame, years: int = 5) -> DataFrame:
    """Compute the rolling count, mean, min and max over the ``years`` calendar years ending at each row."""
    trailing_window = _series_window().rangeBetween(1 - years, 0)
    return panel.select(
        *SERIES_KEY,
        "annee",
        count("valeur").over(trailing_window).alias("n_values"),
        avg("valeur").over(trailing_window).alias("mean_value"),
        F.min("valeur").over(trailing_window).alias("min_value"),
        F.max("valeur").over(trailing_window).alias("max_value"),
    )


def decade_growth(panel: DataFrame) -> DataFrame:
    """Compute the compound annual growth rate between a series' first and last positive values in each decade."""
    endpoints = (
        panel.filter(col("valeur") > 0)
        .groupBy(*SERIES_KEY, (col("annee") - col("annee") % 10).alias("decade"))
        .agg(
            F.min("annee").alias("first_annee"),
            F.max("annee").alias("last_annee"),
            min_by("valeur", "annee").alias("first_valeur"),
            max_by("valeur", "annee").alias("last_valeur"),
        )
    )
    n_years = col("last_annee") - col("first_annee")
    growth_factor = F.pow(col("last_valeur") / col("first_valeur"), 1 / n_years)
    return endpoints.filter(n_years > 0).withColumn(
        "growth_pct", 100 * (growth_factor - 1)
    )


def outliers(
    panel: DataFrame, min_values: int = 10, min_score: float = 10.0
) -> DataFrame:
    """Find values more than ``min_score`` median absolute deviations from the median of their series."""
    window = Window.partitionBy(*SERIES_KEY)
    deviation = F.abs(col("valeur") - col("median_value"))
    return (
        _drop_null_values(panel)
        .withColumns(
            {
                "median_value": median("valeur").over(window),
                "n_values": count("*").over(window),
            }
        )
        .filter(col("n_values") >= min_values)
        .select(
            *SERIES_KEY,
            "annee",
            "valeur",
            "median_value",
            median(deviation).over(window).alias("mad"),
        )
        .withColumn("score", try_divide(deviation, "mad"))
        .filter(col("score") > min_score)
    )


def trend_forecast(
    panel: DataFrame, horizon: int = 3, min_values: int = 5
) -> DataFrame:
    """Fit a least squares linear trend to each series and forecast ``horizon`` years past its last value."""
    trends = (
        _drop_null_values(panel)
        .groupBy(*SERIES_KEY)
        .agg(
            count("*").alias("n_values"),
            F.max("annee").alias("last_annee"),
            regr_intercept("valeur", "annee").alias("intercept"),
            regr_slope("valeur", "annee").alias("slope"),
        )
        .filter(col("n_values") >= min_values)
    )
    forecast_year = explode(
        sequence(col("last_annee") + 1, col("last_annee") + horizon)
    )
    forecast = col("intercept") + col("slope") * col("annee")
    return trends.withColumn("annee", forecast_year).select(
        *SERIES_KEY, "annee", "n_values", forecast.alias("forecast")
    )


def _series_window() -> WindowSpec:
    return Window.partitionBy(*SERIES_KEY).orderBy("annee")


def _drop_null_values(panel: DataFrame) -> DataFrame:
    return panel.filter(col("valeur").isNotNull())
