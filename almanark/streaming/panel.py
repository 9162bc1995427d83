"""Streaming jobs over the raw log. Rows are flattened in the streaming query so unused columns are pruned."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from almanark.analytics.revisions import deduplicate_per_load, revision_alerts
from almanark.models import star
from almanark.models.staging import VERSION_ORDER, flatten, deduplicate_versions
from almanark.operators.joins import join_null_safe, build_key_filter
from almanark.plans.incremental import apply_diff, get_affected_members
from almanark.plans.warehouse import Warehouse
from almanark.schemas import OBSERVATION_KEY
from almanark.session import run_concurrently
from almanark.sources.keyed import DELETED_COLUMN, KeyedTable
from almanark.sources.scratch import materialize
from almanark.sources.table import Table
from almanark.streaming.runner import start_job


def maintain_panel(
    raw: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Upsert the latest version of each observation into ``current_panel``.

    The table resolves each key to its latest version, so late-arriving older rows have no effect. Cost scales
    only with batch size, since the panel is neither read nor duplicated in streaming state.
    """
    panel_table = warehouse.keyed_table("current_panel")
    state_location = warehouse.stream_state("current_panel")
    return start_job(
        flatten(raw),
        lambda batch_df: panel_table.merge(deduplicate_versions(batch_df)),
        state_location,
        interval,
    )


def maintain_star(
    raw: DataFrame,
    lookup_df: DataFrame,
    warehouse: Warehouse,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain the fact table and its three dimensions. A fact is deleted when its value becomes null.

    Dimensions are written before facts and their members are never deleted, which preserves referential integrity.
    """
    state_location = warehouse.stream_state("star")
    panel_table = KeyedTable(
        warehouse.spark,
        f"{state_location}/panel",
        OBSERVATION_KEY,
        version_order=VERSION_ORDER,
    )
    indicator_table = KeyedTable(
        warehouse.spark, f"{state_location}/indicators", ["indicateur_code"]
    )

    def update_years(latest_df: DataFrame) -> None:
        warehouse.keyed_table("dim_annee").merge(star.year_dimension(latest_df))

    def update_countries(latest_df: DataFrame) -> None:
        countries_df = get_affected_members(
            latest_df, panel_table, "pays_code", "pays_nom"
        )
        warehouse.keyed_table("dim_pays").merge(star.country_dimension(countries_df))

    def update_indicators(latest_df: DataFrame) -> None:
        indicator_table.merge(
            get_affected_members(
                latest_df, panel_table, "indicateur_code", "indicateur_nom"
            )
        )
        warehouse.table("dim_indicateur").replace(
            star.indicator_dimension(indicator_table.read(), lookup_df)
        )

    def process_batch(batch_df: DataFrame) -> None:
        latest_df = panel_table.merge(deduplicate_versions(batch_df))
        # The first merge result is already stored; later ones need a lookup, so materialize to avoid repeating it.
        if panel_table.version() > 1:
            latest_df = materialize(latest_df)
        dimension_updates = (update_years, update_countries, update_indicators)
        run_concurrently(
            warehouse.spark,
            (partial(update, latest_df) for update in dimension_updates),
        )
        facts_df = star.with_dimension_keys(latest_df).withColumn(
            DELETED_COLUMN, col("valeur").isNull()
        )
        warehouse.keyed_table("fact_valeurs").merge(facts_df)

    return start_job(flatten(raw), process_batch, state_location, interval)


def raise_revision_alerts(
    raw: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Maintain the ``revision_alerts`` table.

    A late-arriving row can fall between two existing versions, so alerts for each affected observation are
    recomputed from its full history, and stale alerts are updated or deleted.
    """
    state_location = warehouse.stream_state("revision_alerts")
    history_table = Table(
        warehouse.spark, f"{state_location}/versions", sorted_by="pays_code"
    )
    alert_table = warehouse.keyed_table("revision_alerts")

    def process_batch(batch_df: DataFrame) -> None:
        affected_keys_df = history_table.append(deduplicate_per_load(batch_df)).select(
            *OBSERVATION_KEY
        )
        if not alert_table.exists():
            alert_table.replace(
                revision_alerts(deduplicate_per_load(history_table.read()))
            )
            return
        candidates_df = history_table.read().filter(
            build_key_filter(affected_keys_df, "pays_code")
        )
        history_df = deduplicate_per_load(
            join_null_safe(
                candidates_df, affected_keys_df, OBSERVATION_KEY, "left_semi"
            )
        )
        apply_diff(
            alert_table,
            alert_table.matching(affected_keys_df),
            revision_alerts(history_df),
        )
        history_table.consolidate()

    return start_job(
        flatten(raw).select(*OBSERVATION_KEY, "inserted_at", "valeur"),
        process_batch,
        state_location,
        interval,
    )
