"""Incrementally update stored marts from new loads, writing only changed rows."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from almanark.models import star
from almanark.models.features import feature_table, filter_feature_years
from almanark.models.staging import current_values, long_panel
from almanark.models.wide import wide_panel
from almanark.operators.changes import compare_rows
from almanark.operators.joins import build_key_filter
from almanark.plans.warehouse import Warehouse
from almanark.schemas import COUNTRY_YEAR_KEY, FACT_KEY
from almanark.sources.keyed import DELETED_COLUMN, KeyedTable
from almanark.sources.scratch import materialize


def update_marts(new_rows: DataFrame, warehouse: Warehouse) -> dict[str, DataFrame]:
    """Apply new raw log rows to an existing warehouse and return the fact and feature changes.

    Newer versions always supersede older ones, so earlier log rows are not read. Dimensions are updated first
    so that an interrupted run never leaves orphaned facts.
    """
    merged_rows = warehouse.keyed_table("built_panel").merge(long_panel(new_rows))
    year_dim = warehouse.keyed_table("dim_annee")
    affected_years = materialize(star.year_dimension(merged_rows))
    apply_diff(
        year_dim, year_dim.matching(affected_years.select("annee_id")), affected_years
    )
    restate_dimensions(merged_rows, warehouse)
    fact_changes = restate_facts(merged_rows, warehouse)
    return {
        "fact_valeurs": fact_changes,
        "fct_indicateurs_ml": restate_features(merged_rows, warehouse),
    }


def merge_facts(new_rows: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Merge new raw log rows into ``fact_valeurs`` only and return the changes in ``compare_rows`` format."""
    return restate_facts(current_values(new_rows), warehouse)


def refresh_features(new_rows: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Apply new raw log rows to the stored features only and return the changes in ``compare_rows`` format."""
    return restate_features(
        warehouse.keyed_table("built_panel").merge(long_panel(new_rows)), warehouse
    )


def restate_facts(
    affected_rows: DataFrame,
    warehouse: Warehouse,
    existing_facts: DataFrame | None = None,
) -> DataFrame:
    """Upsert facts for the affected observations, deleting those whose ``valeur`` is null.

    Pass ``existing_facts`` for these observations, if already available, to avoid reading the fact table.
    """
    facts = warehouse.keyed_table("fact_valeurs")
    updates = star.with_dimension_keys(affected_rows)
    if existing_facts is None:
        updates = materialize(updates)
        existing_facts = facts.matching(updates.select(*FACT_KEY))
    return apply_diff(facts, existing_facts, updates.filter(col("valeur").isNotNull()))


def restate_features(affected_rows: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Recompute features after the affected observations have changed in ``built_panel``.

    Only affected country-years are re-pivoted. Each year supplies the lag for the country's next row, so
    features are then recomputed for each affected country from the stored wide rows.
    """
    panel, inputs, features = map(
        warehouse.keyed_table, ("built_panel", "feature_inputs", "fct_indicateurs_ml")
    )
    country_years = materialize(
        filter_feature_years(affected_rows).select(*COUNTRY_YEAR_KEY).distinct()
    )
    country_filter = build_key_filter(country_years, "pays_code")
    wide = wide_panel(panel.matching(country_years, country_filter)).withColumn(
        DELETED_COLUMN, lit(False)
    )
    inputs.merge(
        country_years.join(wide, list(COUNTRY_YEAR_KEY), "left").fillna(
            {DELETED_COLUMN: True}
        )
    )

    countries = country_years.select("pays_code")
    before = features.matching(countries, country_filter)
    after = feature_table(inputs.matching(countries, country_filter))
    return apply_diff(features, before, after)


def restate_dimensions(affected_rows: DataFrame, warehouse: Warehouse) -> None:
    """Insert, rename or delete the affected countries and indicators to match ``built_panel``.

    Other attributes of existing countries, such as region, are preserved.
    """
    panel = warehouse.keyed_table("built_panel")
    country_dim = warehouse.keyed_table("dim_pays")
    before = country_dim.matching(
        materialize(star.country_dimension(affected_rows).select("pays_id"))
    )
    country_updates = star.country_dimension(
        get_affected_members(affected_rows, panel, "pays_code", "pays_nom")
    )
    update_cols = ["countryiso3code", "country_name"]
    apply_diff(
        country_dim,
        before,
        country_updates.select("pays_id", *update_cols).join(
            before.drop(*update_cols), "pays_id", "left"
        ),
    )

    # The lookup may contain duplicate indicators, so this small dimension has no unique merge key.
    indicator_dim = warehouse.table("dim_indicateur")
    lookup = warehouse.table("categories_indicateurs").read()
    existing = indicator_dim.read()
    codes = affected_rows.select(
        col("indicateur_code").alias("indicator_code")
    ).distinct()
    unaffected = existing.join(codes, "indicator_code", "left_anti").select(
        existing.columns
    )
    members = get_affected_members(
        affected_rows, panel, "indicateur_code", "indicateur_nom"
    )
    restated = materialize(unaffected.union(star.indicator_dimension(members, lookup)))
    if not restated.exceptAll(existing).union(existing.exceptAll(restated)).isEmpty():
        indicator_dim.replace(restated)


def get_affected_members(
    affected_rows: DataFrame, panel: KeyedTable, code_col: str, name_col: str
) -> DataFrame:
    """Return each affected code that exists in the panel, with one of its current names.

    Names come from the affected rows where possible. The stored panel is only queried for codes without one.
    """
    members = materialize(star.deduplicate_members(affected_rows, code_col, name_col))
    unnamed_members = members.filter(col(name_col).isNull())
    if unnamed_members.isEmpty():
        return members
    panel_members = star.deduplicate_members(
        panel.matching(unnamed_members.select(code_col)), code_col, name_col
    )
    return members.filter(col(name_col).isNotNull()).union(panel_members)


def apply_diff(table: KeyedTable, before: DataFrame, after: DataFrame) -> DataFrame:
    """Apply the diff from ``before`` to ``after`` to the table in a single merge and return the changed rows."""
    changes = materialize(
        compare_rows(before, after, table.key).filter(col("action") != "keep")
    )
    if not changes.isEmpty():
        table.merge(
            changes.select(
                *table.key, "after.*", (col("action") == "delete").alias(DELETED_COLUMN)
            )
        )
    return changes
