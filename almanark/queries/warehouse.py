"""Jobs that build individual models or the whole warehouse."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from almanark.analytics.coverage import category_coverage
from almanark.models import star
from almanark.models.features import feature_table
from almanark.models.staging import long_panel, report_bad_years
from almanark.models.wide import wide_panel
from almanark.plans import catalog
from almanark.plans.build import (
    build_warehouse,
    build_results_to_df,
    build_working_models,
)
from almanark.plans.refresh import refresh_warehouse
from almanark.queries.workspace import (
    LAST_BUILD,
    get_job_warehouse,
    load_panel_values,
    split_loads,
)
from almanark.sources.inputs import (
    read_lookup,
    read_pages,
    read_raw_data,
    read_register,
    table_location,
)
from almanark.sources.literals import create_literal_df
from almanark.sources.scratch import scratch_location
from almanark.sources.seed import read_lookup_csv, write_lookup_csv

# Separate from the CLI's namespace, so that trying out a job never repoints tables that others rely on.
JOB_NAMESPACE = "almanark_jobs"


def full_refresh(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    namespace: str = JOB_NAMESPACE,
) -> DataFrame:
    """Ingest the pages, then rebuild, validate and publish every model. Return one result per relation."""
    pages = read_pages(spark, data_dir)
    lookup = read_lookup(spark, data_dir)
    warehouse = get_job_warehouse(spark, out_dir)
    results = refresh_warehouse(
        warehouse, pages, lookup, history=table_location(data_dir, "raw_data")
    )
    catalog.publish(warehouse, namespace, catalog.get_built_relations(results))
    return build_results_to_df(spark, results)


def warehouse_build(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    namespace: str = JOB_NAMESPACE,
) -> DataFrame:
    """Build and publish the lookup, two views and five marts, gated by data quality checks, and report on each."""
    warehouse = get_job_warehouse(spark, out_dir)
    results = build_warehouse(
        read_raw_data(spark, data_dir), read_lookup(spark, data_dir), warehouse
    )
    catalog.publish(
        warehouse,
        namespace,
        catalog.get_built_relations(results),
        table_location(data_dir, "raw_data"),
    )
    return build_results_to_df(spark, results)


def build_failure_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the models, and list each failed check with its failure count and all failing rows."""
    warehouse = get_job_warehouse(spark, out_dir)
    build_warehouse(
        read_raw_data(spark, data_dir), read_lookup(spark, data_dir), warehouse
    )
    return warehouse.table("check_failures").read()


def warehouse_publish(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    namespace: str = JOB_NAMESPACE,
    since: datetime = LAST_BUILD,
) -> DataFrame:
    """Publish a build of the loads before ``since``, append the rest, and compare row counts from another session.

    The log and the two views reflect the appended rows; the lookup and the marts are unchanged.
    """
    warehouse = get_job_warehouse(spark, out_dir)
    log, (initial_df, incremental_df) = warehouse.raw_log(), split_loads(
        read_raw_data(spark, data_dir), since
    )
    results = build_warehouse(
        log.replace(initial_df), read_lookup(spark, data_dir), warehouse
    )
    names = ["raw_data", *catalog.get_built_relations(results)]
    catalog.publish(warehouse, namespace, names)
    sizes_before = catalog.get_published_sizes(spark, namespace, names)
    log.append(incremental_df)
    sizes_after = catalog.get_published_sizes(spark, namespace, names)
    rows = [(name, *sizes_before[name], sizes_after[name][1]) for name in names]
    return create_literal_df(
        spark,
        rows,
        "relation string, kind string, rows_before bigint, rows_after bigint",
    )


def data_dictionary(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    namespace: str = JOB_NAMESPACE,
) -> DataFrame:
    """Publish all seven models with their descriptions, and list each column with its type, checks and nulls."""
    warehouse = get_job_warehouse(spark, out_dir)
    build_warehouse(
        read_raw_data(spark, data_dir),
        read_lookup(spark, data_dir),
        warehouse,
        checks=(),
    )
    catalog.publish(
        warehouse, namespace, catalog.MODELS, table_location(data_dir, "raw_data")
    )
    return catalog.build_data_dictionary(spark, namespace)


def csv_seed_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the category lookup to CSV and load it back as the lookup table."""
    csv_path = scratch_location(spark, "lookup")
    write_lookup_csv(read_lookup(spark, data_dir), csv_path)
    return get_job_warehouse(spark, out_dir).publish_table(
        "categories_indicateurs", read_lookup_csv(spark, csv_path)
    )


def stg_indicateurs(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the long panel as a view over the log, and warn about dates that are not valid years."""
    raw_df = read_raw_data(spark, data_dir)
    report_bad_years(raw_df)
    return get_job_warehouse(spark, out_dir).publish_view(
        "stg_indicateurs", long_panel(raw_df)
    )


def int_indicateurs(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the wide panel as a view."""
    return get_job_warehouse(spark, out_dir).publish_view(
        "int_indicateurs", wide_panel(_load_panel(spark, data_dir))
    )


def dim_annee(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rebuild the year dimension."""
    return get_job_warehouse(spark, out_dir).publish_table(
        "dim_annee", star.year_dimension(_load_panel(spark, data_dir))
    )


def dim_pays(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rebuild the country dimension."""
    return get_job_warehouse(spark, out_dir).publish_table(
        "dim_pays", star.country_dimension(_load_panel(spark, data_dir))
    )


def dim_pays_enriched(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rebuild the country dimension with region and income level from the country register."""
    countries = star.country_dimension(_load_panel(spark, data_dir))
    enriched = star.enrich_countries(countries, read_register(spark, data_dir))
    return get_job_warehouse(spark, out_dir).publish_table("dim_pays", enriched)


def dim_indicateur(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rebuild the indicator dimension."""
    indicators = star.indicator_dimension(
        _load_panel(spark, data_dir), read_lookup(spark, data_dir)
    )
    return get_job_warehouse(spark, out_dir).publish_table("dim_indicateur", indicators)


def fact_valeurs(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rebuild the fact table."""
    return get_job_warehouse(spark, out_dir).publish_table(
        "fact_valeurs", star.fact_table(load_panel_values(spark, data_dir))
    )


def fct_indicateurs_ml(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rebuild the feature table."""
    features = feature_table(wide_panel(_load_panel(spark, data_dir)))
    return get_job_warehouse(spark, out_dir).publish_table(
        "fct_indicateurs_ml", features
    )


def star_join_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Join the facts to their three dimensions and publish the denormalised table for reporting."""
    models = build_working_models(
        read_raw_data(spark, data_dir), read_lookup(spark, data_dir)
    )
    flat_df = star.denormalise_facts(
        *(
            models[name]
            for name in ("fact_valeurs", "dim_pays", "dim_annee", "dim_indicateur")
        )
    )
    return get_job_warehouse(spark, out_dir).publish_table("flat_valeurs", flat_df)


def category_year_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count facts, countries and indicators by category and year, with subtotals and a grand total."""
    return category_coverage(
        load_panel_values(spark, data_dir), read_lookup(spark, data_dir)
    )


def _load_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return long_panel(read_raw_data(spark, data_dir))
