"""Shared setup and data loading helpers for the built-in jobs."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from almanark.analytics.peers import PROFILE_MEASURES, country_profiles
from almanark.models.features import feature_table, select_features
from almanark.models.staging import current_values, flatten
from almanark.models.wide import wide_values
from almanark.plans.warehouse import Warehouse
from almanark.sources.inputs import read_raw_data, table_location
from almanark.sources.scratch import scratch_location
from almanark.sources.table import Table

# Assumed time of the previous build in jobs that demonstrate an incremental update.
LAST_BUILD = datetime(2026, 1, 1, tzinfo=UTC)


def get_job_warehouse(spark: SparkSession, out_dir: str | None = None) -> Warehouse:
    """Return the warehouse at ``out_dir``, defaulting to an empty temporary one scoped to the application."""
    return Warehouse(spark, out_dir or scratch_location(spark, "warehouse"))


def open_writable_log(warehouse: Warehouse, data_dir: str) -> Table:
    """Open the warehouse's writable raw log, initialised from the raw data in ``data_dir``."""
    return warehouse.raw_log(history=table_location(data_dir, "raw_data"))


def split_loads(raw_df: DataFrame, cutoff: datetime) -> tuple[DataFrame, DataFrame]:
    """Split the log into rows inserted before ``cutoff`` and rows inserted at or after it."""
    is_before_cutoff = col("inserted_at") < lit(cutoff)
    return raw_df.filter(is_before_cutoff), raw_df.filter(~is_before_cutoff)


def load_all_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and flatten the raw log."""
    return flatten(read_raw_data(spark, data_dir))


def load_panel_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the long panel without name columns."""
    return current_values(read_raw_data(spark, data_dir))


def load_feature_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feature table without name columns."""
    return feature_table(wide_values(load_all_versions(spark, data_dir)))


def load_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the latest complete development profile for each country."""
    return country_profiles(
        select_features(load_all_versions(spark, data_dir), PROFILE_MEASURES)
    )
