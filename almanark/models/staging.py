"""The long panel: the latest version per country, year and indicator, flattened and typed.

Values are not trimmed or case-folded, aggregates are treated as countries, and a null indicator is a distinct
key value. Column names are French: *pays* country, *annee* year, *valeur* value, *nom* name.
"""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from almanark.functions.keys import is_year
from almanark.operators.versions import latest_per_key
from almanark.schemas import OBSERVATION_KEY

logger = logging.getLogger(__name__)

# The latest load takes precedence. The other columns break ties within a load, so results are deterministic.
VERSION_ORDER = ("inserted_at", "valeur", "pays_nom", "indicateur_nom")


class BadYearError(ValueError):
    """Raised in strict mode when the log contains dates that are not valid years."""


def filter_dated_rows(raw_df: DataFrame) -> DataFrame:
    """Keep raw rows with a non-empty country code and a non-null date in any format."""
    return raw_df.filter((col("countryiso3code") != "") & col("date").isNotNull())


def filter_valid_rows(raw_df: DataFrame) -> DataFrame:
    """Keep raw rows with a non-empty country code and a four-digit date."""
    return filter_dated_rows(raw_df).filter(is_year(col("date")))


def flatten(raw_df: DataFrame) -> DataFrame:
    """Flatten valid raw rows to the panel schema, keeping ``inserted_at``."""
    return filter_valid_rows(raw_df).select(
        col("countryiso3code").alias("pays_code"),
        col("country.value").alias("pays_nom"),
        col("date").try_cast("bigint").alias("annee"),
        col("indicator.id").alias("indicateur_code"),
        col("indicator.value").alias("indicateur_nom"),
        col("value").alias("valeur"),
        "inserted_at",
    )


def current_versions(raw_df: DataFrame) -> DataFrame:
    """Return the latest version of each observation with its ``inserted_at``, even if its value is null."""
    return deduplicate_versions(flatten(raw_df))


def deduplicate_versions(versions_df: DataFrame) -> DataFrame:
    """Like :func:`current_versions`, but for rows that are already flattened."""
    return latest_per_key(versions_df, OBSERVATION_KEY, VERSION_ORDER)


def long_panel(raw_df: DataFrame) -> DataFrame:
    """Build ``stg_indicateurs``."""
    return current_versions(raw_df).drop("inserted_at")


def long_panel_sql(log: str) -> str:
    """Return Spark SQL for :func:`long_panel` over the ``log`` table, for a view that works without this library."""
    return f"""
    SELECT pays_code, winner.pays_nom, annee, indicateur_code, winner.indicateur_nom, winner.valeur
    FROM (
        SELECT pays_code, annee, indicateur_code, max(struct({", ".join(VERSION_ORDER)})) AS winner
        FROM (
            SELECT countryiso3code AS pays_code, country.value AS pays_nom, try_cast(date AS bigint) AS annee,
                   indicator.id AS indicateur_code, indicator.value AS indicateur_nom, value AS valeur, inserted_at
            FROM {log} WHERE countryiso3code != '' AND length(date) = 4 AND date RLIKE '[0-9]{{4}}'
        )
        GROUP BY pays_code, annee, indicateur_code
    )"""


def current_values(raw_df: DataFrame) -> DataFrame:
    """Like :func:`current_versions`, but prunes the name columns so they are neither read nor shuffled."""
    values_df = flatten(raw_df).drop("pays_nom", "indicateur_nom")
    return latest_per_key(values_df, OBSERVATION_KEY, ("inserted_at", "valeur"))


def reject_reason() -> Column:
    """Return the reason staging rejects a raw row, or null if the row is valid."""
    country_code = col("countryiso3code")
    date = col("date")
    return (
        when(country_code.isNull(), "null_country")
        .when(country_code == "", "empty_country")
        .when(date.isNull(), "null_date")
        .when(~is_year(date), "bad_year")
    )


def rejected_rows(raw_df: DataFrame) -> DataFrame:
    """Return the raw rows dropped by :func:`filter_valid_rows`, each with its ``reason``."""
    return raw_df.select(
        "row_hash",
        "inserted_at",
        "countryiso3code",
        "date",
        col("indicator.id").alias("indicator_id"),
        reject_reason().alias("reason"),
    ).filter(col("reason").isNotNull())


def report_bad_years(raw_df: DataFrame, strict: bool = False) -> int:
    """Warn about non-null dates that are not valid years and return their count.

    In strict mode, raise :class:`BadYearError` if any row is rejected for that reason.
    """
    stats = (
        raw_df.filter(~is_year(col("date")))
        .agg(
            count("*").alias("n_rows"),
            count_if(reject_reason() == "bad_year").alias("n_rejected"),
            F.max("date").alias("example"),
        )
        .first()
    )
    if stats.n_rows:
        message = f"{stats.n_rows} raw rows have a date that is no year, such as {stats.example!r}"
        if strict and stats.n_rejected:
            raise BadYearError(message)
        logger.warning("%s; the panel leaves them out", message)
    return stats.n_rows
