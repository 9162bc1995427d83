"""PCA-based development index combining income, life expectancy, electricity access and literacy."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from almanark.functions.arithmetic import weighted_sum
from almanark.learning.scaling import Scaling
from almanark.models.features import INCOME, LOG_INCOME, with_log_income
from almanark.operators.moments import compute_moments
from almanark.schemas import COUNTRY_YEAR_KEY

INPUTS = (INCOME, "Esperance_vie", "Acces_electricite", "Alphabetisation_adultes")

INDEX_MEAN, INDEX_DEVIATION = 100.0, 10.0

_FEATURE_COLUMNS = (LOG_INCOME, *INPUTS[1:])

# Weights and eigenvalue gaps below this tolerance are treated as floating-point noise.
_TOLERANCE = 1e-9


@dataclass(frozen=True)
class IndexModel(Scaling):
    """The first principal component of the standardised measures; ``weights`` is None if it is not unique."""

    weights: list[float] | None
    score_deviation: float


def fit(features: DataFrame) -> IndexModel:
    """Fit the first principal component on complete rows, signed so that its first non-zero weight is positive."""
    moments = compute_moments(with_log_income(features), _FEATURE_COLUMNS)
    eigenvalues, eigenvectors = np.linalg.eigh(moments.correlation)
    component = eigenvectors[:, -1]
    weights = (
        component * np.sign(component[np.abs(component) > _TOLERANCE][0])
    ).tolist()
    return IndexModel(
        columns=list(_FEATURE_COLUMNS),
        means=moments.mean.tolist(),
        deviations=moments.deviation.tolist(),
        weights=weights if eigenvalues[-1] - eigenvalues[-2] > _TOLERANCE else None,
        score_deviation=float(np.sqrt(eigenvalues[-1])),
    )


def score(features: DataFrame, model: IndexModel) -> DataFrame:
    """Return ``index_value`` for each complete row, scaled to mean 100 and standard deviation 10 on the training set."""
    index = lit(None).cast("double")
    if model.weights is not None:
        index = (
            INDEX_MEAN
            + INDEX_DEVIATION
            * weighted_sum(model.coordinates(), model.weights)
            / model.score_deviation
        )
    return (
        with_log_income(features)
        .dropna(subset=model.columns)
        .select(*COUNTRY_YEAR_KEY, index.alias("index_value"))
    )
