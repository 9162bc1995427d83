"""Data quality checks, their failing rows, and monitoring reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from almanark.analytics import monitoring
from almanark.models.expectations import DECLARED_CHECKS, DIMENSION_KEYS
from almanark.models.features import INCOME
from almanark.models.staging import long_panel, rejected_rows, report_bad_years
from almanark.models.wide import select_measures
from almanark.operators.checks import (
    evaluate_checks,
    find_null_cells,
    find_orphan_rows,
    find_duplicate_values,
)
from almanark.operators.joins import union_all
from almanark.plans.build import build_star_models, build_working_models
from almanark.queries.workspace import (
    load_all_versions,
    load_feature_values,
    get_job_warehouse,
    load_panel_values,
)
from almanark.schemas import OBSERVATION_KEY
from almanark.sources.inputs import read_lookup, read_raw_data, read_register


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all 27 declared checks, skipping none, and return the failure count of each."""
    models = build_working_models(
        read_raw_data(spark, data_dir), read_lookup(spark, data_dir)
    )
    return evaluate_checks(DECLARED_CHECKS, models)


def staging_rejects(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, strict: bool = False
) -> DataFrame:
    """Quarantine the raw rows rejected by staging; in strict mode, fail afterwards if any has an invalid year."""
    raw = read_raw_data(spark, data_dir)
    quarantined = get_job_warehouse(spark, out_dir).publish_table(
        "staging_rejects", rejected_rows(raw)
    )
    if strict:
        report_bad_years(quarantined, strict=True)
    return quarantined


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """List nulls in the long panel, as errors for key columns and warnings for other columns."""
    panel = long_panel(read_raw_data(spark, data_dir))
    severity = when(col("column_name").isin(*OBSERVATION_KEY), "error").otherwise(
        "warn"
    )
    return find_null_cells(panel, panel.columns).select(
        *OBSERVATION_KEY, "column_name", severity.alias("severity")
    )


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate dimension keys, lookup codes and row hashes."""
    raw = read_raw_data(spark, data_dir)
    lookup = read_lookup(spark, data_dir)
    relations = {
        **build_star_models(long_panel(raw), lookup),
        "raw_data": raw,
        "categories_indicateurs": lookup,
    }
    unique_keys = {
        **DIMENSION_KEYS,
        "raw_data": ["row_hash"],
        "categories_indicateurs": ["indicator_code"],
    }
    return union_all(
        find_duplicate_values(relations[model], columns).select(
            lit(model).alias("model"), "*"
        )
        for model, columns in unique_keys.items()
    )


def check_unique_combination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find observations duplicated within a load, which can make the latest version ambiguous."""
    return monitoring.duplicate_versions(read_raw_data(spark, data_dir))


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List indicator categories outside the accepted values, with the number of affected fact rows."""
    return monitoring.unknown_categories(
        load_panel_values(spark, data_dir), read_lookup(spark, data_dir)
    )


def check_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """List panel rows whose country is not in the register or whose indicator is not in the lookup."""
    observations = load_panel_values(spark, data_dir).select(*OBSERVATION_KEY)
    foreign_keys = {
        "pays_code": (read_register(spark, data_dir), "countryiso3code"),
        "indicateur_code": (read_lookup(spark, data_dir), "indicator_code"),
    }
    return union_all(
        find_orphan_rows(observations, column, *reference).withColumn(
            "column_name", lit(column)
        )
        for column, reference in foreign_keys.items()
    )


def country_name_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List country codes published under multiple names, which can make the models inconsistent."""
    return monitoring.name_conflicts(read_raw_data(spark, data_dir))


def seed_coverage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find indicator codes that are missing, unused or duplicated in the category lookup."""
    return monitoring.lookup_coverage(
        load_panel_values(spark, data_dir), read_lookup(spark, data_dir)
    )


def indicator_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each indicator's last load time and data freshness, since failed fetches raise no error."""
    return monitoring.freshness(
        load_panel_values(spark, data_dir), read_raw_data(spark, data_dir)
    )


def gdp_identity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find country-years whose GDP, population and GDP per capita are inconsistent."""
    return monitoring.gdp_inconsistencies(
        select_measures(
            load_all_versions(spark, data_dir), ["PIB", "Population", INCOME]
        )
    )


def feature_table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every feature by year to monitor missing values and drift."""
    return monitoring.feature_profile(load_feature_values(spark, data_dir))
