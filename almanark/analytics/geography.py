"""Geographic analytics using the country register: regional means, hierarchy rollups and retired codes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    struct,
    trim,
    try_divide,
    zeroifnull,
)

from almanark.catalogue import MEASURES
from almanark.operators.links import (
    find_terminal_nodes,
    find_reachable_nodes,
    sum_over_descendants,
)
from almanark.schemas import COUNTRY_YEAR_KEY
from almanark.sources.scratch import materialize

ADDITIVE_INDICATORS = (MEASURES["PIB"], MEASURES["Population"])


def filter_countries(df: DataFrame, register: DataFrame) -> DataFrame:
    """Keep rows whose ``pays_code`` has a region in the register, which excludes aggregates."""
    countries = register.filter(col("region").isNotNull()).select(
        col("countryiso3code").alias("pays_code")
    )
    return df.join(countries, "pays_code", "left_semi")


def regional_means(panel: DataFrame, register: DataFrame) -> DataFrame:
    """Compute each indicator's mean by region and year, weighting countries by that year's population."""
    regions = register.select(
        col("countryiso3code").alias("pays_code"), trim("region").alias("region")
    )
    weights = (
        panel.filter(
            (col("indicateur_code") == MEASURES["Population"]) & (col("valeur") > 0)
        )
        .join(regions.filter(col("region") != ""), "pays_code")
        .select(*COUNTRY_YEAR_KEY, "region", col("valeur").alias("weight"))
    )
    return (
        panel.filter(col("valeur").isNotNull())
        .join(materialize(weights), list(COUNTRY_YEAR_KEY))
        .groupBy("region", "annee", "indicateur_code")
        .agg(
            count("*").alias("n_countries"),
            F.sum("weight").alias("population"),
            (F.sum(col("weight") * col("valeur")) / F.sum("weight")).alias(
                "weighted_mean"
            ),
        )
    )


def ancestors(register: DataFrame) -> DataFrame:
    """Return one row per area and registered ancestor, with the ``depth`` between them."""
    return find_reachable_nodes(_parent_edges(register)).toDF(
        "countryiso3code", "ancestor_code", "depth"
    )


def rollup(
    panel: DataFrame,
    register: DataFrame,
    indicators: Sequence[str] = ADDITIVE_INDICATORS,
) -> DataFrame:
    """Sum the leaf values under each aggregate by year and indicator, and compare with its published value.

    Leaves are pre-aggregated by direct parent, so only partial sums propagate up the hierarchy.
    """
    group_columns = ["annee", "indicateur_code"]
    filtered = panel.filter(
        col("indicateur_code").isin(*indicators) & col("valeur").isNotNull()
    )
    values = materialize(
        filtered.select(col("pays_code").alias("node"), *group_columns, "valeur")
    )
    parents = register.select(col("parent_code").alias("countryiso3code")).distinct()
    aggregates = materialize(register.join(parents, "countryiso3code", "left_semi"))

    leaf_edges = _parent_edges(register).join(
        aggregates, col("node") == col("countryiso3code"), "left_anti"
    )
    by_parent = (
        values.join(leaf_edges, "node")
        .groupBy(col("target").alias("node"), *group_columns)
        .agg(count("*").alias("n_leaves"), F.sum("valeur").alias("leaf_sum"))
    )
    sums = sum_over_descendants(
        by_parent, _parent_edges(aggregates), group_columns
    ).withColumnRenamed("node", "ancestor_code")
    published = values.toDF("ancestor_code", *group_columns, "published")
    comparison = sums.join(published, ["ancestor_code", *group_columns], "left")
    return comparison.withColumn("ratio", try_divide("leaf_sum", "published"))


def merge_successor_series(panel: DataFrame, register: DataFrame) -> DataFrame:
    """Remap the panel's non-null values to each country's final successor code.

    Conflicts are resolved by fewest replacement hops, then by lowest source code. A code whose replacement
    chain leads to a cycle is left unchanged.
    """
    edges = (
        register.select("countryiso3code", "replaced_by")
        .dropna()
        .toDF("node", "target")
    )
    successors = find_terminal_nodes(edges).toDF("pays_code", "successor", "hops")
    candidate = struct(
        zeroifnull("hops").alias("hops"),
        col("pays_code").alias("source_code"),
        "valeur",
    )
    return (
        panel.filter(col("valeur").isNotNull())
        .join(successors, "pays_code", "left")
        .groupBy(
            coalesce("successor", "pays_code").alias("current_code"),
            "annee",
            "indicateur_code",
        )
        .agg(F.min(candidate).alias("best"))
        .select(
            "current_code",
            "annee",
            "indicateur_code",
            "best.valeur",
            "best.source_code",
            "best.hops",
        )
    )


def _parent_edges(register: DataFrame) -> DataFrame:
    edges = (
        register.select("countryiso3code", "parent_code")
        .dropna()
        .toDF("node", "target")
    )
    registered = register.select(col("countryiso3code").alias("target"))
    return edges.join(registered, "target", "left_semi").select("node", "target")
