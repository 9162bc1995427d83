"""Least squares regression from moments computed in a single pass."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from almanark.functions.arithmetic import weighted_sum
from almanark.operators.moments import compute_moments

# Singular values of the predictor correlation matrix below this fraction of the largest count as floating-point noise.
_RANK_TOLERANCE = 1e-11


@dataclass(frozen=True)
class LinearModel:
    """A fitted linear model. If rank-deficient, ``determined`` is false and the standardised weights have minimum norm."""

    predictors: list[str]
    weights: list[float]
    intercept: float
    determined: bool

    def prediction(self) -> Column:
        return weighted_sum(
            [col(name) for name in self.predictors], self.weights, self.intercept
        )


def fit_least_squares(
    df: DataFrame, predictors: Sequence[str], target: str
) -> LinearModel:
    """Fit ordinary least squares with an intercept on rows with no missing target or predictors.

    Unlike MLlib's regression, which falls back to an iterative solver, this reports when the fit is not unique.
    """
    moments = compute_moments(df, [*predictors, target])
    correlation = moments.correlation
    stddevs = moments.deviation
    standardised_weights, _, rank, _ = np.linalg.lstsq(
        correlation[:-1, :-1], correlation[:-1, -1], _RANK_TOLERANCE
    )
    weights = (
        standardised_weights
        * stddevs[-1]
        / np.where(stddevs[:-1] > 0, stddevs[:-1], np.inf)
    )
    intercept = moments.mean[-1] - weights @ moments.mean[:-1]
    return LinearModel(
        list(predictors),
        weights.tolist(),
        float(intercept),
        bool(rank == len(predictors)),
    )
