"""Queries that train, save and apply the machine learning models."""

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from almanark.analytics.peers import PROFILE_FEATURES
from almanark.learning import (
    anomalies,
    clusters,
    development,
    growth,
    imputation,
    income_level,
    life_expectancy,
)
from almanark.learning.store import save_model
from almanark.models.features import select_features
from almanark.models.wide import wide_values
from almanark.plans.warehouse import Warehouse
from almanark.queries.workspace import (
    load_all_versions,
    load_feature_values,
    get_job_warehouse,
    load_profiles,
)
from almanark.schemas import COUNTRY_YEAR_KEY
from almanark.session import run_concurrently
from almanark.sources.inputs import read_register
from almanark.sources.scratch import materialize

logger = logging.getLogger(__name__)


def growth_forecast(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train a model to forecast next year's GDP per capita growth, and backtest it from 2018 onward."""
    warehouse = get_job_warehouse(spark, out_dir)
    labelled_rows = materialize(
        growth.build_labelled_rows(load_feature_values(spark, data_dir))
    )
    model = growth.fit(labelled_rows)
    save_model(model, warehouse.table("growth_model"))
    predictions = growth.predict(labelled_rows, model).select(
        *COUNTRY_YEAR_KEY, "held_out", "target", "prediction"
    )
    _report_metrics(warehouse, "growth_backtest", growth.backtest(predictions, model))
    return predictions


def life_expectancy_regression(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Regress life expectancy on income, electricity access and health spending, and predict its missing values."""
    features = _load_features(spark, data_dir, life_expectancy.INPUTS)
    model = life_expectancy.fit(features)
    save_model(model, get_job_warehouse(spark, out_dir).table("life_expectancy_model"))
    return life_expectancy.predict(features, model)


def income_level_classifier(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict every country's income level, and evaluate accuracy on held-out countries."""
    warehouse = get_job_warehouse(spark, out_dir)
    features = select_features(load_all_versions(spark, data_dir), income_level.INPUTS)
    country_features = materialize(
        income_level.build_country_features(features, read_register(spark, data_dir))
    )
    model = income_level.fit(country_features)
    save_model(model, warehouse.table("income_level_model"))
    predictions = income_level.predict(country_features, model).select(
        "pays_code", "held_out", "label", "prediction"
    )
    _report_metrics(
        warehouse, "income_level_accuracy", income_level.held_out_accuracy(predictions)
    )
    return predictions


def country_clusters(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Group countries into four clusters by development profile, numbered from poorest to richest."""
    profiles = load_profiles(spark, data_dir)
    model = clusters.fit(profiles, PROFILE_FEATURES)
    save_model(model, get_job_warehouse(spark, out_dir).table("cluster_model"))
    return clusters.assign(profiles, model).select("pays_code", "cluster", "distance")


def development_index(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute a composite index of income, life expectancy, electricity access and literacy per country-year."""
    features = _load_features(spark, data_dir, development.INPUTS)
    model = development.fit(features)
    save_model(model, get_job_warehouse(spark, out_dir).table("development_model"))
    return development.score(features, model)


def missing_value_estimates(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Impute missing social measures, and evaluate the estimates on held-out values."""
    measures = imputation.unpivot_measures(
        _load_features(spark, data_dir, imputation.INPUTS), hide=True
    )
    warehouse = get_job_warehouse(spark, out_dir)
    estimates = warehouse.publish_table(
        "measure_estimates", imputation.impute_missing(measures)
    )
    _report_metrics(warehouse, "estimate_errors", imputation.held_out_errors(estimates))
    return estimates.drop("baseline")


def country_year_anomaly_scores(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute a multivariate anomaly score per country-year, and identify the measure most likely responsible."""
    warehouse = get_job_warehouse(spark, out_dir)
    view_features = materialize(
        anomalies.build_view_features(wide_values(load_all_versions(spark, data_dir)))
    )
    fitted_models = run_concurrently(
        spark, (partial(anomalies.fit, view_features, view) for view in anomalies.VIEWS)
    )
    models_by_view = dict(zip(anomalies.VIEWS, fitted_models, strict=True))
    for view, model in models_by_view.items():
        save_model(model, warehouse.table(f"anomaly_{view}_model"))
    return anomalies.score(view_features, models_by_view)


def _load_features(
    spark: SparkSession, data_dir: str, names: Sequence[str]
) -> DataFrame:
    return materialize(select_features(load_all_versions(spark, data_dir), names))


def _report_metrics(warehouse: Warehouse, name: str, metrics: DataFrame) -> None:
    """Publish and log a model's evaluation metrics (a single row, or one row per measure)."""
    for row in warehouse.publish_table(name, metrics).collect():
        logger.info("%s: %s", name, row.asDict())
