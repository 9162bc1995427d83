"""Individual ingestion and modelling steps, run in isolation to inspect their intermediate output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from almanark.functions import keys
from almanark.ingest.fetches import review_pages
from almanark.ingest.loader import find_new_records, require_records
from almanark.ingest.records import (
    as_log_rows,
    fingerprinted_records,
    flat_fields,
    typed_records,
)
from almanark.models import features, staging, star
from almanark.models.wide import select_measures, wide_panel, wide_values
from almanark.queries.workspace import (
    load_all_versions,
    get_job_warehouse,
    load_panel_values,
    open_writable_log,
)
from almanark.schemas import COUNTRY_YEAR_KEY, OBSERVATION_KEY, PAGE_KEY
from almanark.sources.inputs import read_lookup, read_pages, read_raw_data
from almanark.sources.scratch import materialize


def drop_failed_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the pages that remain after dropping every fetch with an invalid or missing page."""
    return review_pages(read_pages(spark, data_dir)).accepted.select(*PAGE_KEY)


def check_not_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records in each run, and fail if all runs are empty."""
    validation = review_pages(read_pages(spark, data_dir))
    require_records(validation.n_records)
    record_counts = validation.fetches.groupBy("run_at").agg(
        F.sum("received").alias("n_records")
    )
    return record_counts.withColumn("passed", col("n_records") > 0)


def union_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union each run's records across all indicators and pages, keeping duplicates."""
    return typed_records(review_pages(read_pages(spark, data_dir)).accepted).select(
        "run_at", *flat_fields()
    )


def row_fingerprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row hash of every fetched record, with the canonical JSON that was hashed."""
    return fingerprinted_records(review_pages(read_pages(spark, data_dir)).accepted)


def anti_join_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the row hashes that each run would append, without writing to the log."""
    validation = review_pages(read_pages(spark, data_dir))
    records = materialize(fingerprinted_records(validation.accepted))
    new_batch = find_new_records(
        records, validation.n_records, read_raw_data(spark, data_dir)
    )
    return new_batch.records.select("run_at", "row_hash")


def stamp_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert every fetched record, new or existing, to a log row with its row hash and its run's load timestamp."""
    return _flatten_log(as_log_rows(row_fingerprint(spark, data_dir)))


def scan_or_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the log's rows before and after seeding it with historical data; a missing log reads as empty."""
    warehouse = get_job_warehouse(spark)
    logs = {
        "missing": warehouse.raw_log().read(),
        "adopted": open_writable_log(warehouse, data_dir).read(),
    }
    row_counts = [
        log.agg(lit(state).alias("state"), count("*").alias("n_rows"))
        for state, log in logs.items()
    ]
    return row_counts[0].union(row_counts[1])


def append_sink(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append the historical data to the warehouse's log, creating the log if needed, and read it back."""
    log = get_job_warehouse(spark, out_dir).raw_log()
    history = read_raw_data(spark, data_dir)
    if not history.isEmpty():
        log.append(history)
    return _flatten_log(log.read())


def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attach a warehouse to the session and read its raw log by name."""
    _attach_log(spark, data_dir)
    return _flatten_log(spark.table("raw_data"))


def materialize_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attach a warehouse and query its wide view in SQL to count the countries reporting income each year."""
    _attach_log(spark, data_dir)
    return spark.sql(
        "SELECT annee, count(PIB_par_habitant) AS n_countries FROM int_indicateurs GROUP BY annee"
    )


def materialize_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Materialize the wide panel as a table, so readers avoid the latency of recomputing the view from the log."""
    wide = wide_panel(staging.long_panel(read_raw_data(spark, data_dir)))
    return get_job_warehouse(spark, out_dir).publish_table("wide_panel", wide)


def filter_valid_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the raw rows that pass staging validation."""
    return _flatten_log(staging.filter_valid_rows(read_raw_data(spark, data_dir)))


def strict_cast(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Cast dates to years. Rows with an invalid year fail the job in strict mode and are dropped otherwise."""
    raw = read_raw_data(spark, data_dir)
    rows = staging.filter_dated_rows(raw) if strict else staging.filter_valid_rows(raw)
    return rows.select(
        "row_hash",
        keys.strict_year(col("date")).alias("annee"),
        col("value").alias("valeur"),
    )


def flatten_rename(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all versions of every observation, using the panel's column names."""
    return load_all_versions(spark, data_dir)


def latest_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each observation, with its load timestamp."""
    return staging.current_versions(read_raw_data(spark, data_dir))


def filter_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the non-null observations that become fact rows, with their natural keys."""
    return (
        load_panel_values(spark, data_dir)
        .select(*OBSERVATION_KEY, "valeur")
        .dropna(subset="valeur")
    )


def surrogate_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every observation with its hashed surrogate keys, including withdrawn (null) values."""
    return star.with_dimension_keys(load_panel_values(spark, data_dir))


def distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct years in the panel."""
    return star.year_dimension(load_panel_values(spark, data_dir)).select("annee")


def group_any_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate indicators to one name per code."""
    return star.deduplicate_members(
        _load_panel(spark, data_dir), "indicateur_code", "indicateur_nom"
    )


def typed_null_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the countries, with null string columns as placeholders for attributes from the register."""
    return star.country_dimension(_load_panel(spark, data_dir)).select(
        "countryiso3code", "region", "income_level"
    )


def left_join_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join the observed indicators to the lookup; unmatched indicators have a null category."""
    categories = star.category_pairs(read_lookup(spark, data_dir))
    return _load_indicator_codes(spark, data_dir).join(
        categories, "indicateur_code", "left"
    )


def coalesce_default(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each observed indicator's category, using the default for indicators missing from the lookup."""
    return star.with_category(
        _load_indicator_codes(spark, data_dir), read_lookup(spark, data_dir)
    )


def pivot_conditional_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the panel's values to one column per catalogue indicator, without reading the name columns."""
    return wide_values(load_all_versions(spark, data_dir))


def group_max_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the country name selected for each country-year in the wide panel."""
    return wide_panel(_load_panel(spark, data_dir), measures={})


def filter_year_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the wide panel to the years used to compute features."""
    return features.filter_feature_years(pivot_conditional_max(spark, data_dir))


def safe_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute health and education spending as fractions of GDP, for all years that have a row for either."""
    spending = select_measures(
        load_all_versions(spark, data_dir), list(features.SHARES.values())
    )
    return features.with_shares(spending).select(*COUNTRY_YEAR_KEY, *features.SHARES)


def lag_previous(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return income and lagged income for each feature year, before rows with null income are dropped."""
    return features.with_previous_income(
        filter_year_range(spark, data_dir).select(*COUNTRY_YEAR_KEY, features.INCOME)
    )


def growth_pct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return income growth for each feature year, before rows with null income are dropped."""
    return features.with_growth(lag_previous(spark, data_dir))


def _attach_log(spark: SparkSession, data_dir: str) -> None:
    warehouse = get_job_warehouse(spark)
    open_writable_log(warehouse, data_dir)
    warehouse.attach()


def _flatten_log(log: DataFrame) -> DataFrame:
    return log.select("row_hash", "inserted_at", *flat_fields())


def _load_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.long_panel(read_raw_data(spark, data_dir))


def _load_indicator_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return group_any_label(spark, data_dir).select("indicateur_code")
