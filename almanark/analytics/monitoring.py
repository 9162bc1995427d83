"""Data quality reports for issues that the declared checks do not cover."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    call_function,
    col,
    count,
    count_if,
    lit,
    max_by,
    stddev_samp,
    struct,
    try_divide,
    unix_micros,
    when,
    zeroifnull,
)

from almanark.catalogue import CATEGORIES
from almanark.functions.arithmetic import varies
from almanark.models.features import FEATURES, INCOME
from almanark.models.star import category_pairs
from almanark.operators.checks import find_unaccepted_rows
from almanark.operators.joins import union_all
from almanark.schemas import COUNTRY_YEAR_KEY, SERIES_KEY
from almanark.sources.scratch import materialize

_MICROSECONDS_PER_DAY = 86_400_000_000


def duplicate_versions(raw: DataFrame) -> DataFrame:
    """Find observations duplicated within a load, and count their rows and distinct values, including null."""
    key = ["countryiso3code", "date", "indicator_id", "inserted_at"]
    by_value = (
        raw.withColumn("indicator_id", col("indicator.id"))
        .groupBy(*key, "value")
        .count()
    )
    by_key = by_value.groupBy(*key).agg(
        F.sum("count").alias("n_rows"), count("*").alias("n_values")
    )
    return by_key.filter(col("n_rows") > 1)


def unknown_categories(panel: DataFrame, lookup: DataFrame) -> DataFrame:
    """Count the dimension rows and facts for each category outside the allowed set."""
    invalid_pairs = find_unaccepted_rows(
        category_pairs(lookup), "categorie", CATEGORIES
    )
    pair_counts = invalid_pairs.groupBy("indicateur_code", "categorie").agg(
        count("*").alias("n_rows")
    )
    affected = panel.join(invalid_pairs, "indicateur_code", "left_semi")
    fact_counts = affected.groupBy("indicateur_code").agg(
        count("valeur").alias("n_facts")
    )
    by_category = pair_counts.join(fact_counts, "indicateur_code").groupBy("categorie")
    return by_category.agg(
        F.sum("n_rows").alias("n_rows"), F.sum("n_facts").alias("n_facts")
    )


def name_conflicts(raw: DataFrame) -> DataFrame:
    """List the names of each country code published under multiple names, flagging the latest."""
    names = materialize(
        raw.filter((col("countryiso3code") != "") & col("country.value").isNotNull())
        .groupBy(
            col("countryiso3code").alias("pays_code"),
            col("country.value").alias("pays_nom"),
        )
        .agg(
            count("*").alias("n_rows"),
            F.min("inserted_at").alias("first_seen"),
            F.max("inserted_at").alias("last_seen"),
        )
    )
    conflicts = (
        names.groupBy("pays_code")
        .agg(
            count("*").alias("n_names"),
            F.max(struct("last_seen", "pays_nom"))["pays_nom"].alias("latest"),
        )
        .filter(col("n_names") > 1)
    )
    is_latest = col("pays_nom") == col("latest")
    return names.join(materialize(conflicts), "pays_code").select(
        *names.columns, is_latest.alias("is_latest")
    )


def lookup_coverage(panel: DataFrame, lookup: DataFrame) -> DataFrame:
    """Classify each indicator code in either input as ``missing`` from the lookup, ``unused``, ``repeated`` or ``ok``."""
    lookup_codes = lookup.select("indicator_code", lit(True).alias("listed"))
    panel_codes = panel.select(
        col("indicateur_code").alias("indicator_code"), lit(True).alias("observed")
    )
    status = (
        when(col("n_seed_rows") == 0, "missing")
        .when(col("n_observations") == 0, "unused")
        .when(col("n_seed_rows") > 1, "repeated")
        .otherwise("ok")
    )
    return (
        union_all([lookup_codes, panel_codes])
        .filter(col("indicator_code").isNotNull())
        .groupBy("indicator_code")
        .agg(
            count("listed").alias("n_seed_rows"),
            count("observed").alias("n_observations"),
        )
        .withColumn("status", status)
    )


def freshness(panel: DataFrame, raw: DataFrame) -> DataFrame:
    """Report each indicator's last load time, lag behind the log's latest load, latest year and country coverage."""
    last_loaded = F.max("last_loaded_at").alias("last_loaded_at")
    by_last_year = (
        panel.withColumnRenamed("inserted_at", "last_loaded_at")
        .groupBy(*SERIES_KEY)
        .agg(
            last_loaded,
            F.max(when(col("valeur").isNotNull(), col("annee"))).alias("last_year"),
        )
        .groupBy("indicateur_code", "last_year")
        .agg(last_loaded, count("last_year").alias("n_series"))
    )
    indicators = by_last_year.groupBy("indicateur_code").agg(
        last_loaded,
        F.max("last_year").alias("latest_year"),
        F.sum("n_series").alias("n_countries"),
        zeroifnull(max_by("n_series", "last_year")).alias("n_countries_latest"),
    )
    lag_micros = unix_micros(raw.agg(F.max("inserted_at")).scalar()) - unix_micros(
        "last_loaded_at"
    )
    days_behind = call_function("div", lag_micros, lit(_MICROSECONDS_PER_DAY)).alias(
        "days_behind"
    )
    return indicators.select(
        "indicateur_code",
        "last_loaded_at",
        days_behind,
        "latest_year",
        "n_countries",
        "n_countries_latest",
    )


def gdp_inconsistencies(wide: DataFrame, tolerance: float = 0.05) -> DataFrame:
    """Find country-years where GDP per capita differs from GDP / population beyond the relative ``tolerance``."""
    diff = col(INCOME) - col("implied")
    abs_implied = F.abs("implied")
    return (
        wide.filter(col("Population") > 0)
        .select(
            *COUNTRY_YEAR_KEY,
            "PIB",
            "Population",
            INCOME,
            try_divide("PIB", "Population").alias("implied"),
        )
        .filter(F.abs(diff) > tolerance * abs_implied)
        .withColumn("gap_pct", try_divide(diff, abs_implied) * 100)
    )


def feature_profile(features: DataFrame) -> DataFrame:
    """Compute row and null counts, min, max, mean and sample standard deviation per feature and year."""
    unpivoted = features.unpivot("annee", list(FEATURES), "feature", "value")
    return unpivoted.groupBy("annee", "feature").agg(
        count("*").alias("n_rows"),
        count_if(col("value").isNull()).alias("n_null"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        avg("value").alias("mean_value"),
        (stddev_samp("value") * varies("value").cast("int")).alias("stddev_value"),
    )
