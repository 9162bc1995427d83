"""Tests for the physical plan properties that the jobs rely on at scale."""

import re

import pytest

from almanark.analytics import series
from almanark.ingest.records import as_log_rows
from almanark.models import star
from almanark.models.features import INCOME, feature_table, select_features
from almanark.models.staging import flatten, long_panel
from almanark.models.wide import wide_panel
from almanark.operators.checks import NotNull, count_failures
from almanark.operators.joins import MAX_BROADCAST_DIGESTS, find_new_keys
from almanark.session import settings
from almanark.sources.inputs import read_lookup, read_raw_data


@pytest.fixture
def raw(spark, sample_data):
    return read_raw_data(spark, sample_data)


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def extract_plan_operators(plan):
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


@pytest.mark.parametrize(
    ("model", "n_shuffles"),
    [
        (star.year_dimension, 1),
        (star.fact_table, 1),
        (star.country_dimension, 2),
        (wide_panel, 2),
        (lambda panel_df: feature_table(wide_panel(panel_df)), 3),
        (series.gaps, 2),
        (series.outliers, 2),
    ],
)
def test_models_aggregate_before_first_shuffle_and_avoid_python_udfs(
    raw, plan_of, model, n_shuffles
):
    operators = extract_plan_operators(plan_of(model(long_panel(raw))))
    assert operators.count("Exchange") == n_shuffles
    assert operators[operators.index("Exchange") - 1].endswith("Aggregate")
    assert not any("Python" in operator for operator in operators)


def test_select_features_shuffles_once_with_column_pruning_and_predicate_pushdown(
    raw, plan_of
):
    plan = plan_of(select_features(flatten(raw), [INCOME]))
    assert extract_plan_operators(plan).count("Exchange") == 1
    assert "EqualTo(indicator.id,NY.GDP.PCAP.CD)" in plan
    assert (
        "ReadSchema: struct<indicator:struct<id:string>,countryiso3code:string,date:string,value:double,"
        in plan
    )


def test_filters_on_new_log_rows_do_not_reparse_json(raw, plan_of):
    records_df = raw.selectExpr(
        "row_hash", "inserted_at AS run_at", "obs_status AS payload"
    )
    assert plan_of(flatten(as_log_rows(records_df))).count("parseJson") == 1


def test_not_null_checks_are_pushed_down_to_scan(raw, plan_of, monkeypatch):
    plans = []
    monkeypatch.setattr(
        type(raw), "collect", lambda df: plans.append(plan_of(df)) or []
    )
    count_failures([NotNull("raw", "date"), NotNull("raw", "value")], {"raw": raw})
    assert "PushedFilters: [Or(IsNull(date),IsNull(value))]" in plans[0]


def test_lookup_is_broadcast_only_below_threshold(spark, raw, sample_data, plan_of):
    def get_operators():
        return extract_plan_operators(
            plan_of(
                star.indicator_dimension(
                    long_panel(raw), read_lookup(spark, sample_data)
                )
            )
        )

    assert "BroadcastExchange" in get_operators()
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "100"}):
        assert "BroadcastExchange" not in get_operators()


@pytest.mark.parametrize(
    ("batch_rows", "screened"),
    [(10, True), (MAX_BROADCAST_DIGESTS + 1, False), (None, False)],
)
def test_history_is_prefiltered_by_broadcast_only_for_known_small_batches(
    raw, plan_of, batch_rows, screened
):
    plan = plan_of(
        find_new_keys(raw.limit(10), raw, "row_hash", "inserted_at", batch_rows)
    )
    assert ("BroadcastExchange" in plan) == screened
