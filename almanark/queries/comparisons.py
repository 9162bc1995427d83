"""Cross-country comparison queries."""

from pyspark.sql import DataFrame, SparkSession

from almanark.analytics import distribution, effects, geography, peers
from almanark.catalogue import MEASURES
from almanark.models.features import INCOME, select_features
from almanark.models.wide import select_measures
from almanark.operators.moments import pairwise_correlations
from almanark.queries.workspace import (
    load_all_versions,
    load_panel_values,
    load_profiles,
)
from almanark.sources.inputs import read_register


def indicator_year_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cross-country summary statistics per indicator and year, including exact quartiles."""
    return distribution.yearly_statistics(load_panel_values(spark, data_dir))


def country_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank countries per indicator and year, including the year-over-year rank change."""
    return distribution.rankings(
        load_panel_values(spark, data_dir), read_register(spark, data_dir)
    )


def indicator_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between catalogue indicators over all country-years."""
    wide = select_measures(load_all_versions(spark, data_dir), list(MEASURES))
    return pairwise_correlations(wide, list(MEASURES)).toDF(
        "measure_a", "measure_b", "n_pairs", "correlation"
    )


def between_country_inequality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the yearly population-weighted Gini coefficient of GDP per capita across countries."""
    wide = select_measures(load_all_versions(spark, data_dir), [INCOME, "Population"])
    return distribution.income_inequality(wide, read_register(spark, data_dir))


def income_mobility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count country transitions between GDP per capita quintiles over ten years."""
    return distribution.quintile_moves(
        select_features(load_all_versions(spark, data_dir), [INCOME])
    )


def income_convergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure income convergence between poorer and richer countries over each ten-year window."""
    incomes = select_features(load_all_versions(spark, data_dir), [INCOME])
    return distribution.convergence(
        geography.filter_countries(incomes, read_register(spark, data_dir))
    )


def country_year_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute residuals after removing country and year fixed effects."""
    return effects.country_year_effects(
        select_features(load_all_versions(spark, data_dir), [INCOME])
    )


def peer_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each country's five nearest neighbours using exact search."""
    return peers.closest_peers(load_profiles(spark, data_dir))


def approx_peer_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each country's five approximate nearest neighbours, shuffling less data than exact search."""
    return peers.closest_peers(load_profiles(spark, data_dir), slack=1.5)


def peer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group countries into connected components of the mutual nearest-neighbour graph."""
    return peers.mutual_peer_groups(load_profiles(spark, data_dir))
