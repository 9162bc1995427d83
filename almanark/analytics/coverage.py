"""Data coverage metrics by category and year."""

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, when

from almanark.models.star import with_category
from almanark.operators.joins import join_null_safe, union_all
from almanark.schemas import OBSERVATION_KEY
from almanark.sources.scratch import materialize

_GROUP_COLUMNS = ("categorie", "annee")


def category_coverage(panel: DataFrame, lookup: DataFrame) -> DataFrame:
    """Compute exact fact, country and indicator counts by category and year, with subtotals and a grand total.

    Facts are pre-aggregated to indicator-year and country-year grain before the grouping sets expand the rows.
    """
    facts = materialize(
        panel.dropna(subset=["indicateur_code", "valeur"]).select(*OBSERVATION_KEY)
    )
    by_indicator = _join_categories_with_total(
        facts.groupBy("indicateur_code", "annee").count(), lookup
    )
    by_country = (
        _join_categories_with_total(facts, lookup)
        .select(*_GROUP_COLUMNS, "pays_code")
        .distinct()
    )
    fact_counts = _group_with_subtotals(by_indicator).agg(
        F.sum("count").alias("n_facts"),
        count_distinct("indicateur_code").alias("n_indicators"),
    )
    country_counts = _group_with_subtotals(by_country).agg(
        count_distinct("pays_code").alias("n_countries")
    )

    has_category, has_year = (col(name).isNotNull() for name in _GROUP_COLUMNS)
    level = (
        when(has_category & has_year, "category_year")
        .when(has_category, "category")
        .when(has_year, "year")
        .otherwise("total")
    )
    coverage = join_null_safe(fact_counts, country_counts, _GROUP_COLUMNS)
    return coverage.select(
        level.alias("level"), *_GROUP_COLUMNS, "n_facts", "n_countries", "n_indicators"
    )


def _join_categories_with_total(df: DataFrame, lookup: DataFrame) -> DataFrame:
    """Emit each row once per distinct category of its indicator, and once with a null category for the total."""
    return union_all([with_category(df, lookup, distinct=True), df])


def _group_with_subtotals(df: DataFrame) -> GroupedData:
    return df.groupingSets([_GROUP_COLUMNS, ["categorie"]], *_GROUP_COLUMNS)
