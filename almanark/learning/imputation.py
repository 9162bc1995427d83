"""Impute missing social measures in the feature table.

The default estimate is the measure's median across country-years in the same income band. If the country
reports the measure in other years, the median of its nearest years is more reliable and takes precedence.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    floor,
    get,
    lit,
    log2,
    md5,
    percentile_approx,
    shiftright,
    sort_array,
    struct,
    transform,
    when,
    zeroifnull,
)

from almanark.models.features import INCOME
from almanark.schemas import COUNTRY_YEAR_KEY
from almanark.sources.scratch import materialize

SOCIAL_MEASURES = (
    "Esperance_vie",
    "Chomage",
    "Acces_electricite",
    "Alphabetisation_adultes",
    "part_sante_pib",
    "part_education_pib",
)
INPUTS = (INCOME, *SOCIAL_MEASURES)

# Large enough for the median to be robust to one misreported year, and small enough to follow a trend.
_NEAREST_YEARS = 4

# Income is bucketed on a log2 scale, with this many bands per doubling.
_BANDS_PER_DOUBLING = 2


def unpivot_measures(features: DataFrame, hide: bool = False) -> DataFrame:
    """Unpivot to one row per country, year and social ``measure``, with the income and the ``visible`` value.

    If ``hide`` is set, a hash-based 1/16 sample of values is moved from ``visible`` to ``actual`` as a test set.
    """
    long_df = features.unpivot(
        [*COUNTRY_YEAR_KEY, INCOME], list(SOCIAL_MEASURES), "measure", "value"
    )
    is_held_out = lit(hide) & md5(
        concat_ws("|", *COUNTRY_YEAR_KEY, "measure")
    ).startswith("0")
    value = col("value")
    return long_df.withColumns(
        {"visible": when(~is_held_out, value), "actual": when(is_held_out, value)}
    ).drop("value")


def impute_missing(long_df: DataFrame) -> DataFrame:
    """Return rows where ``visible`` is null, with an imputed ``estimate`` and the measure's median as ``baseline``."""
    income_band = zeroifnull(floor(log2(INCOME) * _BANDS_PER_DOUBLING))
    banded = long_df.withColumn("band", income_band)
    medians = materialize(
        banded.groupingSets([["measure", "band"], ["measure"]], "measure", "band").agg(
            percentile_approx("visible", 0.5).alias("norm")
        )
    )
    baselines = medians.filter(col("band").isNull()).select(
        "measure", col("norm").alias("baseline")
    )

    observation = when(col("visible").isNotNull(), struct("annee", "visible"))
    missing = (
        banded.withColumn(
            "reported",
            collect_list(observation).over(Window.partitionBy("pays_code", "measure")),
        )
        .filter(col("visible").isNull())
        .withColumn("nearest", _nearest_values(col("reported")))
        .drop("reported")
        .join(medians, ["measure", "band"], "left")
        .join(baselines, "measure", "left")
    )
    estimate = coalesce(_median(col("nearest")), "norm", "baseline")
    return missing.select(
        *COUNTRY_YEAR_KEY, "measure", "actual", estimate.alias("estimate"), "baseline"
    )


def held_out_errors(estimates: DataFrame) -> DataFrame:
    """Return the held-out median absolute error of the estimates and of the baseline for each measure."""
    actual = col("actual")
    return estimates.groupBy("measure").agg(
        count(actual).alias("n_hidden"),
        percentile_approx(F.abs(col("estimate") - actual), 0.5).alias("median_error"),
        percentile_approx(F.abs(col("baseline") - actual), 0.5).alias("baseline_error"),
    )


def _nearest_values(observations: Column) -> Column:
    """Return the values observed in the years nearest to the row's year, sorted in ascending order."""
    with_distances = transform(
        observations,
        lambda obs: struct(
            F.abs(obs["annee"] - col("annee")).alias("gap"),
            obs["visible"].alias("value"),
        ),
    )
    return sort_array(F.slice(sort_array(with_distances), 1, _NEAREST_YEARS)["value"])


def _median(sorted_values: Column) -> Column:
    size = F.size(sorted_values)
    return (
        get(sorted_values, shiftright(size - 1, 1)) / 2
        + get(sorted_values, shiftright(size, 1)) / 2
    )
