"""Cross-country distribution statistics: quartiles, ranks, inequality, mobility and convergence."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    expr,
    regr_slope,
    stddev_pop,
    try_divide,
    when,
)

from almanark.analytics.geography import filter_countries
from almanark.functions.arithmetic import varies
from almanark.models.features import INCOME, LOG_INCOME, with_log_income
from almanark.operators.ranking import exact_quantiles, with_weight_below
from almanark.schemas import SERIES_KEY

_INDICATOR_YEAR = ("indicateur_code", "annee")


def yearly_statistics(panel: DataFrame) -> DataFrame:
    """Compute the count, min, max, exact quartiles and mean across countries per indicator and year."""
    values = panel.filter(col("valeur").isNotNull()).select(*_INDICATOR_YEAR, "valeur")
    ranked = with_weight_below(values, _INDICATOR_YEAR, "valeur")
    return ranked.groupBy(*_INDICATOR_YEAR).agg(
        count("*").alias("n_values"),
        F.min("valeur").alias("min_value"),
        *exact_quantiles("valeur", {"p25": 0.25, "p50": 0.5, "p75": 0.75}),
        F.max("valeur").alias("max_value"),
        avg("valeur").alias("mean_value"),
    )


def rankings(panel: DataFrame, register: DataFrame) -> DataFrame:
    """Rank countries by descending value per indicator and year, with the year-over-year gain in rank."""
    values = (
        filter_countries(panel, register)
        .select(*_INDICATOR_YEAR, "pays_code", "valeur")
        .dropna()
    )
    ranked = with_weight_below(
        values.withColumn("valeur", -col("valeur")), _INDICATOR_YEAR, "valeur"
    )
    previous_year_window = (
        Window.partitionBy(*SERIES_KEY).orderBy("annee").rangeBetween(-1, -1)
    )
    return ranked.select(
        *_INDICATOR_YEAR,
        "pays_code",
        (-col("valeur")).alias("valeur"),
        (col("below") + 1).alias("rank"),
        col("total").alias("n_ranked"),
        (F.max("below").over(previous_year_window) - col("below")).alias(
            "places_gained"
        ),
    )


def income_inequality(wide: DataFrame, register: DataFrame) -> DataFrame:
    """Compute the population-weighted Gini coefficient of GDP per capita between countries, by year.

    The sum of pairwise differences equals the sum of income * (population below - population above),
    which avoids a self-join.
    """
    income = col(INCOME)
    population = col("people")
    by_income = (
        filter_countries(wide.filter((income > 0) & (col("Population") > 0)), register)
        .groupBy("annee", INCOME)
        .agg(F.sum("Population").alias("people"), count("*").alias("n_countries"))
    )
    population_above = col("total") - col("below") - population
    pairwise_diff_sum = F.sum(population * income * (col("below") - population_above))
    ranked = with_weight_below(by_income, ["annee"], INCOME, weight="people")
    return ranked.groupBy("annee").agg(
        F.sum("n_countries").alias("n_countries"),
        F.sum(population).alias("population"),
        (F.sum(population * income) / F.sum(population)).alias("mean_income"),
        try_divide(
            pairwise_diff_sum, F.sum(population) * F.sum(population * income)
        ).alias("gini"),
    )


def quintile_moves(features: DataFrame, years: int = 10) -> DataFrame:
    """Count country transitions between GDP per capita quintiles over exactly ``years`` years."""
    ranked = with_weight_below(
        features.select("pays_code", "annee", INCOME), ["annee"], INCOME
    )
    end_year_window = (
        Window.partitionBy("pays_code").orderBy("annee").rangeBetween(years, years)
    )
    transitions = (
        ranked.withColumn("from_quintile", expr("cast(1 + 5 * below div total as int)"))
        .withColumn("to_quintile", F.max("from_quintile").over(end_year_window))
        .filter(col("to_quintile").isNotNull())
        .groupBy("from_quintile", "to_quintile")
        .agg(count("*").alias("n_moves"))
    )
    from_quintile_total = F.sum("n_moves").over(Window.partitionBy("from_quintile"))
    return transitions.withColumn("share", col("n_moves") / from_quintile_total)


def convergence(features: DataFrame, years: int = 10) -> DataFrame:
    """Measure income convergence over the following ``years`` years for each start year.

    ``beta`` is the slope of annual log growth on initial log income, negative if poorer countries grew faster.
    ``spread_before`` and ``spread_after`` are the standard deviations of log income for the same countries.
    """
    end_year_window = (
        Window.partitionBy("pays_code").orderBy("annee").rangeBetween(years, years)
    )
    periods = with_log_income(features).select(
        "annee", LOG_INCOME, F.max(LOG_INCOME).over(end_year_window).alias("later")
    )
    by_start_year = periods.dropna().groupBy(col("annee").alias("start_annee"))
    slope = regr_slope((col("later") - col(LOG_INCOME)) / years, LOG_INCOME)
    return by_start_year.agg(
        count("*").alias("n_countries"),
        when(varies(LOG_INCOME), slope).alias("beta"),
        stddev_pop(LOG_INCOME).alias("spread_before"),
        stddev_pop("later").alias("spread_after"),
    )
