"""Roll back bad loads from the raw log.

Refetching would not undo them: the earlier, correct records are already logged and would be skipped as duplicates.
"""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_and, bool_or, col, lit, when

from almanark.models import star
from almanark.models.staging import flatten, deduplicate_versions
from almanark.operators.joins import join_null_safe
from almanark.plans.incremental import (
    apply_diff,
    restate_facts,
    restate_features,
    restate_dimensions,
)
from almanark.plans.warehouse import Warehouse
from almanark.schemas import FACT_KEY, OBSERVATION_KEY
from almanark.sources.keyed import DELETED_COLUMN
from almanark.sources.scratch import materialize
from almanark.sources.table import Table


def roll_back_loads(warehouse: Warehouse, start: datetime, end: datetime) -> DataFrame:
    """Move loads in ``[start, end)`` from the raw log to ``raw_quarantine`` and repair the marts.

    Returns one row per affected observation. Its ``outcome`` is ``dropped`` if no version remains,
    ``superseded`` if a later version exists, and ``restored`` otherwise; ``old_valeur`` and ``valeur`` are the
    fact values before and after. Every step is idempotent, so an interrupted rollback can be rerun and
    rerunning a completed one is a no-op. Tables maintained by streaming jobs are not repaired.
    """
    period = "-".join(
        f"{timestamp.astimezone(UTC):%Y%m%dT%H%M%S%f}" for timestamp in (start, end)
    )
    snapshot = warehouse.table(f"rollbacks/{period}/old_values")
    log = warehouse.raw_log()
    facts = warehouse.keyed_table("fact_valeurs")
    log_version, log_rows = log.version(), log.read()
    in_period = (col("inserted_at") >= lit(start)) & (col("inserted_at") < lit(end))
    removed_rows = log_rows.filter(in_period)

    def with_old_fact(observations: DataFrame) -> DataFrame:
        keyed_rows = observations.select("*", *star.fact_keys())
        existing_facts = facts.matching(keyed_rows.select(*FACT_KEY)).withColumnRenamed(
            "valeur", "old_valeur"
        )
        return join_null_safe(keyed_rows, existing_facts, FACT_KEY, "left").drop(
            *FACT_KEY
        )

    has_rows_to_remove = not removed_rows.isEmpty()
    snapshot_fact_version = None
    if has_rows_to_remove:
        removed_rows = _quarantine(removed_rows, in_period, warehouse)
    # The marts are unchanged until the rows are removed from the log, so the snapshot can be retaken until then.
    if has_rows_to_remove or not snapshot.exists():
        snapshot_fact_version = facts.version()
        snapshot.replace(
            with_old_fact(
                materialize(flatten(removed_rows).select(*OBSERVATION_KEY).distinct())
            )
        )
    if has_rows_to_remove:
        log_rows = log.replace(log_rows.filter(~in_period), after=log_version)

    report = warehouse.table(f"rollbacks/{period}/report_{snapshot.version()}")
    if report.exists():
        return report.read()
    affected_rows = snapshot.read()
    latest_remaining = deduplicate_versions(
        join_null_safe(
            flatten(log_rows),
            affected_rows.select(*OBSERVATION_KEY),
            OBSERVATION_KEY,
            "left_semi",
        )
    )
    restated = materialize(
        join_null_safe(affected_rows, latest_remaining, OBSERVATION_KEY, "left")
    )
    # The snapshot can only replace a fact table read if that table has not been written to since.
    old_facts = star.fact_table(affected_rows.withColumnRenamed("old_valeur", "valeur"))
    _repair_marts(
        restated,
        warehouse,
        old_facts if facts.version() == snapshot_fact_version else None,
    )

    inserted_at = col("inserted_at")
    old_value = col("old_valeur")
    new_value = col("valeur")
    outcome = (
        when(inserted_at.isNull(), "dropped")
        .when(inserted_at >= lit(end), "superseded")
        .otherwise("restored")
    )
    # Facts that compare equal are not rewritten, so a signed zero keeps its stored sign.
    fact_value = when(new_value == old_value, old_value).otherwise(new_value)
    return report.replace(
        restated.select(
            *OBSERVATION_KEY,
            outcome.alias("outcome"),
            "inserted_at",
            "old_valeur",
            fact_value.alias("valeur"),
        )
    )


def _quarantine(
    removed_rows: DataFrame, in_period: Column, warehouse: Warehouse
) -> DataFrame:
    """Append rows missing from ``raw_quarantine``. Return all removed rows, read back from it if all were new."""
    quarantine = Table(
        warehouse.spark, f"{warehouse.location}/raw_quarantine", removed_rows.schema
    )
    already_quarantined = quarantine.read().filter(in_period)
    if already_quarantined.isEmpty():
        return quarantine.append(removed_rows)
    quarantine.append(removed_rows.exceptAll(already_quarantined))
    return removed_rows


def _repair_marts(
    restated: DataFrame, warehouse: Warehouse, old_facts: DataFrame | None
) -> None:
    """Repair the marts, updating facts before dimensions so that an interrupted run never leaves orphaned facts."""
    panel = warehouse.keyed_table("built_panel")
    changes = restated.select(
        *panel.read().columns, col("inserted_at").isNull().alias(DELETED_COLUMN)
    )
    if not changes.isEmpty():
        panel.merge(changes)
    restate_facts(restated, warehouse, old_facts)
    restate_features(restated, warehouse)
    restate_dimensions(restated, warehouse)
    _repair_years(changes, warehouse)


def _repair_years(changes: DataFrame, warehouse: Warehouse) -> None:
    """Delete years from ``dim_annee`` that have no panel rows left after the changes.

    Any non-deleted row confirms that its year still exists. The stored panel is only queried for years without one.
    """
    panel = warehouse.keyed_table("built_panel")
    year_dim = warehouse.keyed_table("dim_annee")
    by_year = changes.groupBy("annee").agg(
        bool_or(DELETED_COLUMN).alias("some_gone"),
        bool_and(DELETED_COLUMN).alias("all_gone"),
    )
    years_with_deletes = materialize(by_year.filter("some_gone"))
    remaining_years = years_with_deletes.filter("NOT all_gone").select("annee")
    years_to_check = years_with_deletes.filter("all_gone").select("annee")
    if not years_to_check.isEmpty():
        remaining_years = remaining_years.union(
            panel.matching(years_to_check).select("annee")
        )
    apply_diff(
        year_dim,
        year_dim.matching(years_with_deletes.select("annee")),
        star.year_dimension(remaining_years),
    )
