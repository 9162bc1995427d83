"""The star schema: three dimensions and a fact table, linked by hashed surrogate keys.

Dimensions are built from the full panel, so a member with only null values has a dimension row but no facts.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, grouping, lit, trim, when

from almanark.catalogue import UNCATEGORISED
from almanark.functions.keys import null_if_empty, surrogate_key
from almanark.schemas import FACT_KEY, OBSERVATION_KEY

_REGISTER_FIELDS = ("region", "income_level")


def dimension_members(panel: DataFrame) -> DataFrame:
    """Return the distinct years (with ``n_rows``) and country and indicator code/name pairs in a single pass.

    Each row is null in the columns of the other two grouping sets. Dimensions exclude null keys, so this small
    result yields the same dimensions as the full panel.
    """
    year = ["annee"]
    country = ["pays_code", "pays_nom"]
    indicator = ["indicateur_code", "indicateur_nom"]
    grouped = panel.groupingSets(
        [year, country, indicator], *year, *country, *indicator
    )
    return grouped.agg(when(grouping("annee") == 0, count("*")).alias("n_rows"))


def year_dimension(panel: DataFrame) -> DataFrame:
    """Build ``dim_annee`` from the years present in the panel, rather than a full calendar."""
    years_df = panel.select("annee").filter(col("annee").isNotNull()).distinct()
    return years_df.select(surrogate_key(col("annee")).alias("annee_id"), "annee")


def country_dimension(panel: DataFrame) -> DataFrame:
    """Build ``dim_pays``. Region and income level are null until populated by :func:`enrich_countries`."""
    return deduplicate_members(panel, "pays_code", "pays_nom").select(
        surrogate_key(col("pays_code")).alias("pays_id"),
        col("pays_code").alias("countryiso3code"),
        col("pays_nom").alias("country_name"),
        *(lit(None).cast("string").alias(name) for name in _REGISTER_FIELDS),
    )


def indicator_dimension(panel: DataFrame, lookup_df: DataFrame) -> DataFrame:
    """Build ``dim_indicateur``. Duplicate lookup codes are preserved so that the checks can detect them."""
    return with_category(
        deduplicate_members(panel, "indicateur_code", "indicateur_nom"), lookup_df
    ).select(
        surrogate_key(col("indicateur_code")).alias("indicateur_id"),
        col("indicateur_code").alias("indicator_code"),
        col("indicateur_nom").alias("indicator_name"),
        "categorie",
    )


def fact_table(panel: DataFrame) -> DataFrame:
    """Build ``fact_valeurs``: every non-null value with its three dimension keys."""
    return with_dimension_keys(panel.filter(col("valeur").isNotNull()))


def with_dimension_keys(panel: DataFrame) -> DataFrame:
    """Return the panel's values, including nulls, with their three dimension keys."""
    return panel.select(*fact_keys(), "valeur")


def fact_keys() -> list[Column]:
    """Return the three surrogate key expressions for a panel row."""
    return [
        surrogate_key(col(natural)).alias(key)
        for natural, key in zip(OBSERVATION_KEY, FACT_KEY, strict=True)
    ]


def deduplicate_members(
    panel: DataFrame, code_column: str, name_column: str
) -> DataFrame:
    """Return one row per non-null code, taking the maximum name so that rebuilds are deterministic."""
    return (
        panel.filter(col(code_column).isNotNull())
        .groupBy(code_column)
        .agg(F.max(name_column).alias(name_column))
    )


def category_pairs(lookup_df: DataFrame) -> DataFrame:
    """Return ``indicateur_code`` and ``categorie`` for lookup rows with a code, defaulting missing categories."""
    return lookup_df.filter(col("indicator_code") != "").select(
        col("indicator_code").alias("indicateur_code"),
        coalesce(null_if_empty(col("categorie")), lit(UNCATEGORISED)).alias(
            "categorie"
        ),
    )


def with_category(
    df: DataFrame, lookup_df: DataFrame, distinct: bool = False
) -> DataFrame:
    """Left join the category lookup on ``indicateur_code``, marking unmatched rows as uncategorised.

    Each lookup match produces a row. With ``distinct``, code/category pairs are deduplicated before the join.
    """
    categories_df = (
        category_pairs(lookup_df).distinct() if distinct else category_pairs(lookup_df)
    )
    return df.join(categories_df, "indicateur_code", "left").fillna(
        {"categorie": UNCATEGORISED}
    )


def enrich_countries(countries_df: DataFrame, register_df: DataFrame) -> DataFrame:
    """Enrich the country dimension with the register's region and income level, and add a ``registered`` flag."""
    attributes_df = register_df.select(
        "countryiso3code",
        *(null_if_empty(trim(name)).alias(name) for name in _REGISTER_FIELDS),
        lit(True).alias("registered"),
    )
    enriched_df = countries_df.drop(*_REGISTER_FIELDS).join(
        attributes_df, "countryiso3code", "left"
    )
    return enriched_df.fillna({"registered": False}).select(
        *countries_df.columns, "registered"
    )


def denormalise_facts(
    facts_df: DataFrame,
    countries_df: DataFrame,
    years_df: DataFrame,
    indicators_df: DataFrame,
) -> DataFrame:
    """Join facts to their dimensions, replacing surrogate keys with codes and names.

    The country dimension grows with the data and may need a shuffle, so it is joined first, while rows are narrow.
    """
    joined_df = (
        facts_df.join(countries_df, "pays_id")
        .join(years_df, "annee_id")
        .join(indicators_df, "indicateur_id")
    )
    return joined_df.select(
        "countryiso3code",
        "country_name",
        "annee",
        "indicator_code",
        "indicator_name",
        "categorie",
        "valeur",
    )
