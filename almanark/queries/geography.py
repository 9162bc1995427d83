"""Queries for regions, aggregates and retired country codes."""

from pyspark.sql import DataFrame, SparkSession

from almanark.analytics import geography
from almanark.queries.workspace import load_panel_values
from almanark.sources.inputs import read_register


def regional_weighted_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the population-weighted mean of each indicator by region and year."""
    return geography.regional_means(
        load_panel_values(spark, data_dir), read_register(spark, data_dir)
    )


def area_ancestors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each area to all of its ancestors in the hierarchy."""
    return geography.ancestors(read_register(spark, data_dir))


def hierarchy_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up GDP and population through the hierarchy and compare the totals with published aggregates."""
    return geography.rollup(
        load_panel_values(spark, data_dir), read_register(spark, data_dir)
    )


def successor_series_splice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge series published under retired country codes into the current code's series."""
    return geography.merge_successor_series(
        load_panel_values(spark, data_dir), read_register(spark, data_dir)
    )
