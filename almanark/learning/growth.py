"""Forecast next year's GDP per capita growth.

Growth is autocorrelated, so it is regressed on the country's latest, recent and long-run growth. Reporting errors
appear as growth of -100% or +900%, so rates outside wide interquartile range (IQR) bounds are treated as missing.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, percentile_approx, when, zeroifnull

from almanark.functions.arithmetic import weighted_sum
from almanark.learning.linear import fit_least_squares
from almanark.models.features import GROWTH
from almanark.schemas import COUNTRY_YEAR_KEY

FIRST_HELD_OUT_YEAR = 2018

_SIGNALS = ("last_growth", "recent_growth", "long_run_growth")

# The outlier bounds (Tukey's fences) lie this many IQRs outside the quartiles.
_FENCE_WIDTH = 3.0

# Prior weight, in years, used to shrink short histories towards median growth.
_PRIOR_YEARS = 3


@dataclass(frozen=True)
class GrowthModel:
    """The median training target, outlier bounds, and regression coefficients for the three growth features."""

    typical: float
    low: float
    high: float
    weights: list[float]
    intercept: float


def build_labelled_rows(
    features: DataFrame, first_held_out_year: int = FIRST_HELD_OUT_YEAR
) -> DataFrame:
    """Return each country-year with its growth, the next year's growth as ``target``, and a ``held_out`` flag."""
    next_year_window = (
        Window.partitionBy("pays_code").orderBy("annee").rangeBetween(1, 1)
    )
    return features.select(
        *COUNTRY_YEAR_KEY,
        GROWTH,
        (col("annee") >= first_held_out_year).alias("held_out"),
        F.max(GROWTH).over(next_year_window).alias("target"),
    )


def fit(labelled_rows: DataFrame) -> GrowthModel:
    """Fit on the labelled rows that are not held out. With no training data, the model predicts zero growth."""
    training = labelled_rows.filter(~col("held_out"))
    q1, median, q3 = training.approxQuantile("target", [0.25, 0.5, 0.75], 1e-4) or (
        0.0,
        0.0,
        0.0,
    )
    lower_bound = q1 - _FENCE_WIDTH * (q3 - q1)
    upper_bound = q3 + _FENCE_WIDTH * (q3 - q1)
    inliers = _with_signals(training, median, lower_bound, upper_bound).filter(
        col("target").between(lower_bound, upper_bound)
    )
    regression = fit_least_squares(inliers, _SIGNALS, "target")
    return GrowthModel(
        median, lower_bound, upper_bound, regression.weights, regression.intercept
    )


def predict(features: DataFrame, model: GrowthModel) -> DataFrame:
    """Add a finite ``prediction`` to every row, using only the country's growth up to and including that year."""
    prediction = weighted_sum(
        [col(name) for name in _SIGNALS], model.weights, model.intercept
    )
    signals = _with_signals(features, model.typical, model.low, model.high)
    return signals.select(*features.columns, prediction.alias("prediction"))


def backtest(predictions: DataFrame, model: GrowthModel) -> DataFrame:
    """Return one row with the held-out median absolute error of the model and of a median-growth baseline."""
    target = col("target")
    return predictions.filter(col("held_out")).agg(
        count(target).alias("n_held_out"),
        percentile_approx(F.abs(col("prediction") - target), 0.5).alias("median_error"),
        percentile_approx(F.abs(target - model.typical), 0.5).alias("baseline_error"),
    )


def _with_signals(
    df: DataFrame, median: float, lower_bound: float, upper_bound: float
) -> DataFrame:
    excess_growth = when(
        col(GROWTH).between(lower_bound, upper_bound), col(GROWTH) - median
    )
    history_window = Window.partitionBy("pays_code").orderBy("annee")
    signals = (
        excess_growth,
        avg(excess_growth).over(history_window.rangeBetween(-2, 0)),
        F.sum(excess_growth).over(history_window)
        / (count(excess_growth).over(history_window) + _PRIOR_YEARS),
    )
    return df.withColumns(
        {
            name: zeroifnull(signal)
            for name, signal in zip(_SIGNALS, signals, strict=True)
        }
    )
