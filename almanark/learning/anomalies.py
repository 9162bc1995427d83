"""Anomaly detection for country-years with likely reporting errors.

The measures are modelled as multivariate normal in two views. The level view detects unusual combinations of
values. The departure view subtracts each country's median to detect a measure that moves independently of its
usual correlates. Each measure is scored by its absolute residual, in standard deviations, conditional on the
other measures reported that year. A country-year's anomaly score is the maximum of these residuals.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    arrow_udf,
    asinh,
    col,
    concat,
    get,
    lit,
    median,
    when,
)

from almanark.catalogue import MEASURES
from almanark.learning.scaling import Scaling
from almanark.operators.moments import pairwise_correlations
from almanark.schemas import COUNTRY_YEAR_KEY
from almanark.session import register_module_by_value

register_module_by_value(__name__)

VIEWS = ("level", "departure")

# Scores above this threshold are flagged for review.
REVIEW_SCORE = 6.0

# Values whose absolute z-score exceeds this are likely errors and are excluded when estimating correlations.
_FIT_OUTLIER_THRESHOLD = 4.0

# Width of the central 95% interval of a normal distribution, in standard deviations.
_CENTRAL_SPAN = 3.92

# Eigenvalue floor: pairwise correlations use different rows, so their matrix may not be positive definite.
_MIN_VARIANCE = 0.02


@dataclass(frozen=True)
class ViewModel(Scaling):
    """Robust location and scale estimates for one view's columns, and their correlation matrix."""

    correlation: list[list[float]]


def build_view_features(wide_df: DataFrame) -> DataFrame:
    """Return one row per country-year with a feature column for each view and measure.

    The inverse hyperbolic sine behaves like a logarithm, turning a unit error into a constant offset, but also
    handles zero and negative values.
    """
    country_window = Window.partitionBy("pays_code")
    levels = wide_df.select(
        *COUNTRY_YEAR_KEY, *(asinh(name).alias(f"level_{name}") for name in MEASURES)
    )
    return levels.withColumns(
        {
            f"departure_{name}": col(f"level_{name}")
            - median(f"level_{name}").over(country_window)
            for name in MEASURES
        }
    )


def fit(views: DataFrame, view: str) -> ViewModel:
    """Estimate robust scaling parameters and the correlation matrix for one view."""
    columns = [f"{view}_{name}" for name in MEASURES]
    quantiles = [
        q or (0.0, 0.0, 0.0)
        for q in views.approxQuantile(columns, [0.025, 0.5, 0.975], 1e-3)
    ]
    scaling = Scaling(
        columns,
        [q[1] for q in quantiles],
        [(q[2] - q[0]) / _CENTRAL_SPAN for q in quantiles],
    )
    inliers = views.select(
        *(when(F.abs(z) <= _FIT_OUTLIER_THRESHOLD, z) for z in scaling.coordinates())
    ).toDF(*columns)

    pairwise = np.eye(len(columns))
    for pair in pairwise_correlations(inliers, columns).collect():
        a = columns.index(pair.column_a)
        b = columns.index(pair.column_b)
        pairwise[a, b] = pairwise[b, a] = pair.correlation or 0.0
    eigenvalues, eigenvectors = np.linalg.eigh(pairwise)
    correlation = eigenvectors * np.maximum(eigenvalues, _MIN_VARIANCE) @ eigenvectors.T
    return ViewModel(columns, scaling.means, scaling.deviations, correlation.tolist())


def score(views: DataFrame, models: dict[str, ViewModel]) -> DataFrame:
    """Return each country-year's ``score``, its top-scoring ``suspect_measure`` and ``view``, and a ``review`` flag."""
    anomaly_scores = concat(*(_view_anomaly_scores(model) for model in models.values()))
    n_measures = sum(col(f"level_{name}").isNotNull().cast("int") for name in MEASURES)
    scored = views.select(
        *COUNTRY_YEAR_KEY,
        n_measures.alias("n_measures"),
        anomaly_scores.alias("surprises"),
    )
    max_score = array_max("surprises")
    max_index = when(max_score > 0, array_position("surprises", max_score) - 1).cast(
        "int"
    )
    return scored.select(
        *COUNTRY_YEAR_KEY,
        "n_measures",
        max_score.alias("score"),
        get(lit([name for _ in models for name in MEASURES]), max_index).alias(
            "suspect_measure"
        ),
        get(lit([view for view in models for _ in MEASURES]), max_index).alias("view"),
        (max_score > REVIEW_SCORE).alias("review"),
    )


def _view_anomaly_scores(model: ViewModel) -> Column:
    correlation = np.array(model.correlation)

    @arrow_udf("array<double>")
    def score_batch(vectors: pa.Array) -> pa.Array:
        z_scores = (
            vectors.flatten()
            .to_numpy(zero_copy_only=False)
            .reshape(-1, len(correlation))
        )
        residuals = _conditional_residuals(z_scores, correlation)
        return pa.FixedSizeListArray.from_arrays(
            residuals.ravel(), len(correlation)
        ).cast(pa.list_(pa.float64()))

    return score_batch(model.point())


def _conditional_residuals(z_scores: np.ndarray, correlation: np.ndarray) -> np.ndarray:
    """Return each value's absolute standardised residual given the other values in its row, or 0 if missing."""
    observed = ~np.isnan(z_scores)
    both_observed = observed[:, :, None] & observed[:, None, :]
    precision = np.linalg.inv(
        np.where(both_observed, correlation, np.eye(len(correlation)))
    )
    precision_weighted = np.einsum(
        "rij,rj->ri", precision, np.where(observed, z_scores, 0.0)
    )
    return np.abs(precision_weighted) / np.sqrt(np.einsum("rii->ri", precision))
