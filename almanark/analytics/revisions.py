"""Revision history of observations across loads.

An observation has one version per load that contains it: the maximum value in that load. Versions are
deduplicated before windowing, so a window partition has at most one row per load even if the log has duplicates.
"""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    inline,
    lag,
    lead,
    lit,
    row_number,
    struct,
    try_divide,
    unix_micros,
    when,
)

from almanark.models.staging import flatten
from almanark.schemas import OBSERVATION_KEY


def versions_by_load(raw: DataFrame) -> DataFrame:
    """Return one row per observation and load, with its ``valeur``."""
    return deduplicate_per_load(flatten(raw))


def deduplicate_per_load(df: DataFrame) -> DataFrame:
    """Deduplicate flattened rows, or versions built from subsets of the log, to one per observation and load."""
    return df.groupBy(*OBSERVATION_KEY, "inserted_at").agg(
        F.max("valeur").alias("valeur")
    )


def panel_snapshots(raw: DataFrame, cutoffs: Sequence[datetime]) -> DataFrame:
    """Build point-in-time panel snapshots from loads strictly before each cutoff (``as_of``), in one aggregation.

    ``snapshot`` holds the cutoff formatted for use as a directory name.
    """
    inserted_at = col("inserted_at")
    snapshots = (
        struct(
            lit(f"{cutoff.astimezone(UTC):%Y%m%dT%H%M%SZ}").alias("snapshot"),
            lit(cutoff).alias("as_of"),
            F.max(when(inserted_at < lit(cutoff), struct(inserted_at, "valeur"))).alias(
                "version"
            ),
        )
        for cutoff in cutoffs
    )
    return (
        flatten(raw)
        .filter(inserted_at < lit(max(cutoffs)))
        .groupBy(*OBSERVATION_KEY)
        .agg(array(*snapshots).alias("snapshots"))
        .select(*OBSERVATION_KEY, inline("snapshots"))
        .filter(col("version").isNotNull())
        .select(
            "as_of",
            *OBSERVATION_KEY,
            "version.valeur",
            "version.inserted_at",
            "snapshot",
        )
    )


def validity_periods(versions: DataFrame) -> DataFrame:
    """Build SCD Type 2 history: one row per run of equal values, valid from ``valid_from`` until the next change."""
    changed = col("is_first") | ~col("valeur").eqNullSafe(col("previous_valeur"))
    period_starts = _with_previous(versions).filter(changed)
    return period_starts.select(
        *OBSERVATION_KEY,
        row_number().over(_version_window()).alias("period_no"),
        "valeur",
        col("inserted_at").alias("valid_from"),
        lead("inserted_at").over(_version_window()).alias("valid_to"),
    )


def changes_by_load(raw: DataFrame) -> DataFrame:
    """Count the raw rows and the new, filled, withdrawn, revised and unchanged observations in each load."""
    value = col("valeur")
    previous = col("previous_valeur")
    change = (
        when(col("is_first"), "n_new")
        .when(value.eqNullSafe(previous), "n_unchanged")
        .when(previous.isNull(), "n_filled")
        .when(value.isNull(), "n_withdrawn")
        .otherwise("n_revised")
    )
    change_types = ["n_new", "n_filled", "n_withdrawn", "n_revised", "n_unchanged"]
    change_counts = (
        _with_previous(versions_by_load(raw))
        .withColumn("change", change)
        .groupBy("inserted_at")
        .agg(
            *(
                count_if(col("change") == change_type).alias(change_type)
                for change_type in change_types
            )
        )
    )
    row_counts = raw.groupBy("inserted_at").agg(count("*").alias("n_rows"))
    return row_counts.join(change_counts, "inserted_at", "left").fillna(0, change_types)


def revision_sizes(raw: DataFrame) -> DataFrame:
    """Summarise the count and percentage size of revisions from first published to current value, per indicator."""
    value = col("valeur")
    first = col("first")
    current = col("current")
    age_sort_key = when(
        value.isNotNull(), struct((-unix_micros("inserted_at")).alias("age"), value)
    )
    observations = (
        flatten(raw)
        .groupBy(*OBSERVATION_KEY)
        .agg(
            F.max(age_sort_key)["valeur"].alias("first"),
            F.max(struct("inserted_at", value))["valeur"].alias("current"),
        )
        .filter(current.isNotNull())
    )
    abs_pct_change = when(
        current != first, try_divide(100 * F.abs(current - first), F.abs(first))
    )
    return observations.groupBy("indicateur_code").agg(
        count("*").alias("n_observations"),
        count_if(current != first).alias("n_revised"),
        count_if(current > first).alias("n_upward"),
        avg(abs_pct_change).alias("mean_abs_pct"),
        F.max(abs_pct_change).alias("max_abs_pct"),
    )


def revision_alerts(versions: DataFrame, tolerance: float = 0.1) -> DataFrame:
    """Find versions that set a published value to null or change it by more than the relative ``tolerance``."""
    value = col("valeur")
    previous = col("previous_valeur")
    exceeds_tolerance = F.abs(value - previous) > tolerance * F.abs(previous)
    alert_type = when(value.isNull(), "withdrawn").when(exceeds_tolerance, "jump")
    alerts = _with_previous(versions).filter(
        previous.isNotNull() & alert_type.isNotNull()
    )
    return alerts.select(
        *OBSERVATION_KEY, "inserted_at", alert_type.alias("kind"), previous, value
    )


def _version_window() -> WindowSpec:
    return Window.partitionBy(*OBSERVATION_KEY).orderBy("inserted_at")


def _with_previous(versions: DataFrame) -> DataFrame:
    return versions.withColumns(
        {
            "previous_valeur": lag("valeur").over(_version_window()),
            "is_first": lag("inserted_at").over(_version_window()).isNull(),
        }
    )
