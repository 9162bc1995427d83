"""Raw log history: point-in-time snapshots, revisions, incremental updates and compaction."""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from almanark.analytics import revisions
from almanark.models.features import GROWTH, INCOME, PREVIOUS_INCOME
from almanark.models.staging import current_values, long_panel
from almanark.models.star import fact_table
from almanark.operators.joins import join_null_safe
from almanark.plans.build import build_warehouse, store_features
from almanark.plans.compaction import compact_log
from almanark.plans.incremental import merge_facts, refresh_features
from almanark.plans.rollback import roll_back_loads
from almanark.queries.workspace import (
    LAST_BUILD,
    get_job_warehouse,
    split_loads,
    open_writable_log,
)
from almanark.schemas import COUNTRY_YEAR_KEY, FACT_KEY
from almanark.sources.inputs import read_lookup, read_raw_data

BAD_LOADS = (datetime(2026, 1, 1, tzinfo=UTC), datetime(2026, 2, 1, tzinfo=UTC))
AUDIT_DATES = (
    datetime(2025, 1, 1, tzinfo=UTC),
    datetime(2025, 7, 1, tzinfo=UTC),
    LAST_BUILD,
)


def fact_merge(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    since: datetime = LAST_BUILD,
) -> DataFrame:
    """Store facts from loads before ``since``, merge later loads and return the merge action for each fact."""
    initial_rows, new_rows = split_loads(read_raw_data(spark, data_dir), since)
    warehouse = get_job_warehouse(spark, out_dir)
    before = warehouse.table("fact_valeurs").replace(
        fact_table(current_values(initial_rows))
    )
    changes = merge_facts(new_rows, warehouse)
    changed = changes.select(
        *FACT_KEY, "action", col("before.valeur").alias("old_valeur"), "after.valeur"
    )
    unchanged = join_null_safe(before, changes.select(*FACT_KEY), FACT_KEY, "left_anti")
    return changed.unionByName(
        unchanged.withColumns({"action": lit("keep"), "old_valeur": col("valeur")})
    )


def features_incremental_refresh(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    since: datetime = LAST_BUILD,
) -> DataFrame:
    """Store features from loads before ``since``, apply later loads and return the changed rows."""
    initial_rows, new_rows = split_loads(read_raw_data(spark, data_dir), since)
    warehouse = get_job_warehouse(spark, out_dir)
    store_features(
        warehouse.table("built_panel").replace(long_panel(initial_rows)), warehouse
    )
    changes = refresh_features(new_rows, warehouse)
    return changes.select(
        *COUNTRY_YEAR_KEY,
        "action",
        *(f"after.{name}" for name in (INCOME, PREVIOUS_INCOME, GROWTH)),
    )


def load_rollback(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    period: tuple[datetime, datetime] = BAD_LOADS,
) -> DataFrame:
    """Build the marts if needed, roll back the loads in ``period`` and return each affected observation's outcome."""
    warehouse = get_job_warehouse(spark, out_dir)
    log = open_writable_log(warehouse, data_dir)
    if not warehouse.table("fct_indicateurs_ml").exists():
        build_warehouse(log.read(), read_lookup(spark, data_dir), warehouse, checks=())
    return roll_back_loads(warehouse, *period)


def raw_log_compaction(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Remove duplicates and redundant re-appends from a writable copy of the log and return the remaining rows."""
    compacted = compact_log(
        open_writable_log(get_job_warehouse(spark, out_dir), data_dir)
    )
    indicator_id = col("indicator.id").alias("indicator_id")
    return compacted.select(
        "row_hash", "inserted_at", "countryiso3code", "date", indicator_id, "value"
    )


def panel_as_of(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    moments: Sequence[datetime] = AUDIT_DATES,
) -> DataFrame:
    """Store point-in-time snapshots of the long panel, with one partition per snapshot."""
    snapshots = revisions.panel_snapshots(read_raw_data(spark, data_dir), moments)
    stored_snapshots = (
        get_job_warehouse(spark, out_dir)
        .table("panel_snapshots")
        .replace(snapshots, partition_by=["snapshot"])
    )
    return stored_snapshots.drop("snapshot")


def revision_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store each observation's value history with validity periods (SCD Type 2)."""
    periods = revisions.validity_periods(
        revisions.versions_by_load(read_raw_data(spark, data_dir))
    )
    return get_job_warehouse(spark, out_dir).publish_table("revision_history", periods)


def load_change_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the panel changes made by each load, by change type."""
    return revisions.changes_by_load(read_raw_data(spark, data_dir))


def revision_size_by_indicator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the frequency and magnitude of revisions to first-published values per indicator."""
    return revisions.revision_sizes(read_raw_data(spark, data_dir))
