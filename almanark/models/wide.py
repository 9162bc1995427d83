"""The wide panel: one row per country and year, one column per catalogue indicator."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from almanark.catalogue import MEASURES
from almanark.operators.pivot import pivot_max
from almanark.schemas import COUNTRY_YEAR_KEY


def wide_panel(panel: DataFrame, measures: Mapping[str, str] = MEASURES) -> DataFrame:
    """Build ``int_indicateurs``. A country-year is kept even if all of its measures are null.

    ``pays_nom`` is the maximum name across the country-year's panel rows.
    """
    wide_df = pivot_max(
        panel,
        COUNTRY_YEAR_KEY,
        "indicateur_code",
        "valeur",
        measures,
        labels=["pays_nom"],
    )
    return wide_df.select("pays_code", "pays_nom", "annee", *measures)


def wide_panel_sql(panel: str) -> str:
    """Return Spark SQL for :func:`wide_panel` over a long panel table, for a view that works without this library."""
    measure_exprs = (
        f"max(valeur) FILTER (WHERE indicateur_code = '{code}') AS {name}"
        for name, code in MEASURES.items()
    )
    return f"""
    SELECT pays_code, max(pays_nom) AS pays_nom, annee, {", ".join(measure_exprs)}
    FROM {panel} GROUP BY pays_code, annee"""


def wide_values(
    versions_df: DataFrame, measures: Mapping[str, str] = MEASURES
) -> DataFrame:
    """Build the wide panel, without country names, directly from the flattened log.

    The pivot selects the latest version of each cell, avoiding the shuffle needed to build the long panel.
    """
    versioned_df = versions_df.withColumn("version", struct("inserted_at", "valeur"))
    wide_df = pivot_max(
        versioned_df, COUNTRY_YEAR_KEY, "indicateur_code", "version", measures
    )
    return wide_df.select(
        *COUNTRY_YEAR_KEY, *(f"{name}.valeur" for name in measures)
    ).toDF(*COUNTRY_YEAR_KEY, *measures)


def select_measures(versions_df: DataFrame, measure_names: Sequence[str]) -> DataFrame:
    """Compute :func:`wide_values` for selected measures, keeping country-years with a row for any of them.

    Other indicators are filtered out at the scan.
    """
    measures = {name: MEASURES[name] for name in measure_names}
    return wide_values(
        versions_df.filter(col("indicateur_code").isin(*measures.values())), measures
    )
