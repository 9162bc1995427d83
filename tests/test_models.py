"""Tests for the models and their data quality checks, using hand-computed expected values."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col

from almanark.functions.keys import strict_year
from almanark.models import star
from almanark.models.expectations import DECLARED_CHECKS
from almanark.models.features import (
    GROWTH,
    INCOME,
    PREVIOUS_INCOME,
    feature_table,
    select_features,
)
from almanark.models.staging import BadYearError, long_panel, report_bad_years
from almanark.models.wide import wide_panel
from almanark.operators import checks
from almanark.plans.build import build_working_models
from almanark.queries.quality import staging_rejects
from almanark.queries.workspace import load_all_versions, load_feature_values
from almanark.sources.inputs import read_lookup, read_raw_data
from almanark.sources.literals import create_literal_df
from tests.builders import logged, create_raw_df, record
from tests.comparing import collect_sorted_rows


def build_long_panel(spark, rows):
    return long_panel(create_raw_df(spark, rows))


def compute_income_features(spark, income_by_year):
    panel_df = build_long_panel(
        spark,
        [logged(record(value, year=year)) for year, value in income_by_year.items()],
    )
    return collect_sorted_rows(
        feature_table(wide_panel(panel_df)), "annee", PREVIOUS_INCOME, GROWTH
    )


def test_lag_is_null_in_first_year_and_after_nulls_but_skips_missing_years(spark):
    income_by_year = {
        1999: 90,
        2000: 100,
        2001: 125,
        2002: None,
        2003: 200,
        2005: 300,
        2006: 0,
        2023: 50,
        2024: 60,
    }
    assert compute_income_features(spark, income_by_year) == [
        (2000, None, None),
        (2001, 100, 25),
        (2003, None, None),
        (2005, 200, 50),
        (2006, 300, -100),
        (2023, 0, None),
    ]


def test_growth_is_null_on_overflow(spark):
    assert compute_income_features(spark, {2000: 1e-300, 2001: 1e300})[1] == (
        2001,
        1e-300,
        None,
    )


def test_deduplication_breaks_ties_within_a_load_by_value_then_name(spark):
    duplicates = [
        record(value, name=name)
        for value, name in [(None, "Z"), (-1, "Y"), (5, "A"), (5, "B"), (5, None)]
    ]
    rows = [logged(record(99), 0), *(logged(duplicate, 1) for duplicate in duplicates)]
    assert collect_sorted_rows(build_long_panel(spark, rows), "valeur", "pays_nom") == [
        (5.0, "B")
    ]


def test_value_updated_to_null_drops_fact_but_keeps_dimension_row(spark):
    panel_df = build_long_panel(spark, [logged(record(10), 0), logged(record(None), 1)])
    assert star.fact_table(panel_df).isEmpty()
    assert collect_sorted_rows(star.country_dimension(panel_df), "countryiso3code") == [
        ("AAA",)
    ]


def test_fact_keys_are_the_md5_of_the_natural_keys(spark):
    keys = (
        "e52a9d7f668e660411384f7f4cfa3111",
        "08f90c1a417155361a5c4b8d297e0d78",
        "6d20e3d9dfbe271b8d3a3e1b18e3824d",
    )
    assert collect_sorted_rows(
        star.fact_table(build_long_panel(spark, [logged(record(0, "FRA", 2000))]))
    ) == [(*keys, 0.0)]


def test_selected_features_match_feature_table_columns(spark, awkward_data):
    selected_df = select_features(
        load_all_versions(spark, awkward_data), ["Chomage", INCOME, "part_sante_pib"]
    )
    assert collect_sorted_rows(selected_df) == collect_sorted_rows(
        load_feature_values(spark, awkward_data), *selected_df.columns
    )


def test_invalid_years_warn_and_fail_only_in_strict_mode(spark, awkward_data, caplog):
    raw_df = create_raw_df(
        spark, [logged(record(1, year=date)) for date in ("2020", "2021Q3", None)]
    )
    assert report_bad_years(raw_df) == 1
    assert "2021Q3" in caplog.text
    with pytest.raises(BadYearError):
        staging_rejects(spark, awkward_data, strict=True)
    with pytest.raises(PySparkException, match="2021Q3"):
        raw_df.select(strict_year(col("date"))).collect()


def test_there_are_27_distinct_checks():
    assert (
        len({(check.model, check.name, check.column) for check in DECLARED_CHECKS})
        == len(DECLARED_CHECKS)
        == 27
    )


def test_each_check_type_counts_failures(spark):
    invalid_rows = [
        ("a", 1),
        ("a", 1),
        ("a", 2),
        ("z", 1),
        ("z", 2),
        ("y", 1),
        (None, 1),
        (None, 1),
    ]
    relations = {
        "broken": create_literal_df(spark, invalid_rows, "key string, n int"),
        "clean": create_literal_df(spark, [("a", 1)], "key string, n int"),
    }
    declared_checks = [
        check
        for model in relations
        for check in (
            checks.NotNull(model, "key"),
            checks.Unique(model, "key"),
            checks.UniqueCombination(model, ("key", "n")),
            checks.AcceptedValues(model, "key", ("a", "y")),
            checks.Relationship(model, "key", "clean", "key"),
        )
    ]
    results = collect_sorted_rows(
        checks.evaluate_checks(declared_checks, relations),
        "passed",
        "model",
        "check_name",
        "failures",
    )
    assert results[:5] == [
        (False, "broken", "accepted_values", 1),
        (False, "broken", "not_null", 2),
        (False, "broken", "relationships", 3),
        (False, "broken", "unique", 2),
        (False, "broken", "unique_combination", 2),
    ]
    assert [
        (passed, model, failures) for passed, model, _, failures in results[5:]
    ] == [(True, "clean", 0)] * 5


def test_all_declared_checks_run_in_one_query(spark, awkward_data):
    models = build_working_models(
        read_raw_data(spark, awkward_data), read_lookup(spark, awkward_data)
    )
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", "checks")
    try:
        checks.count_failures(DECLARED_CHECKS, models)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert len(sc.statusTracker().getJobIdsForGroup("checks")) <= 4


def test_unique_combination_and_relationship_checks_return_failing_model_rows(spark):
    df = create_literal_df(
        spark, [("a", 1), ("a", 1), ("z", 2), (None, 1), (None, 1)], "key string, n int"
    )
    relations = {"rows": df, "parents": df.filter("key = 'a'")}
    duplicates_df = checks.UniqueCombination("rows", ("key", "n")).offenders(relations)
    assert (
        collect_sorted_rows(duplicates_df)
        == [(None, 1, None)] * 2 + [("a", 1, None)] * 2
    )
    assert collect_sorted_rows(
        checks.Relationship("rows", "key", "parents", "key").offenders(relations)
    ) == [("z", 2, "z")]
