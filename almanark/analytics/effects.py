"""Two-way fixed effects model of log income by country and year."""

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    avg,
    col,
    collect_list,
    count,
    exp,
    get,
    lit,
    size,
    try_divide,
)

from almanark.models.features import (
    FIRST_YEAR,
    INCOME,
    LAST_YEAR,
    LOG_INCOME,
    with_log_income,
)
from almanark.schemas import COUNTRY_YEAR_KEY
from almanark.sources.scratch import materialize

_YEARS = range(FIRST_YEAR, LAST_YEAR + 1)


def country_year_effects(features: DataFrame) -> DataFrame:
    """Return each positive income, its ``expected`` value from a least squares fit of log income, and their ratio.

    Given the year effects, a country's effect is its mean residual. Substituting it into the normal equations
    leaves one equation per year, so the fit is exact and non-iterative for any number of countries.
    """
    incomes = with_log_income(
        materialize(features.filter(col(INCOME) > 0).select(*COUNTRY_YEAR_KEY, INCOME))
    )
    year_effect = get(
        lit(_fit_year_effects(incomes).tolist()),
        (col("annee") - FIRST_YEAR).cast("int"),
    )
    country_effect = avg(col(LOG_INCOME) - year_effect).over(
        Window.partitionBy("pays_code")
    )
    fitted = incomes.select(
        *COUNTRY_YEAR_KEY, INCOME, exp(country_effect + year_effect).alias("expected")
    )
    return fitted.withColumn("ratio", try_divide(INCOME, "expected"))


def _fit_year_effects(incomes: DataFrame) -> np.ndarray:
    country_window = Window.partitionBy("pays_code")
    centred = incomes.select(
        "annee",
        (col(LOG_INCOME) - avg(LOG_INCOME).over(country_window)).alias("deviation"),
        collect_list("annee").over(country_window).alias("years"),
    )
    overlap_exprs = (
        F.sum(array_contains("years", year).cast("double") / size("years"))
        for year in _YEARS
    )
    equations = (
        centred.groupBy("annee")
        .agg(count("*"), array(*overlap_exprs), F.sum("deviation"))
        .collect()
    )

    matrix = np.zeros((len(_YEARS), len(_YEARS)))
    rhs = np.zeros(len(_YEARS))
    for year, n_rows, overlaps, deviation in equations:
        index = year - FIRST_YEAR
        matrix[index] -= overlaps
        matrix[index, index] += n_rows
        rhs[index] = deviation
    # Effects are identified only up to a constant per connected set of years; all solutions give the same fit.
    return np.linalg.lstsq(matrix, rhs, rcond=1e-12)[0]
