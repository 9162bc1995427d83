"""Tests for rollbacks: table scans, edge-case rows and recovery after an interruption."""

import pytest

from almanark.models.features import feature_table
from almanark.models.staging import long_panel
from almanark.models.wide import wide_panel
from almanark.plans import rollback
from almanark.plans.build import build_warehouse, build_star_models
from tests.builders import (
    INCOME_CODE,
    logged,
    create_lookup_df,
    month,
    create_raw_df,
    record,
)
from tests.comparing import collect_sorted_rows

BAD = 12


def load_warehouse(warehouse, rows):
    log = warehouse.raw_log()
    log.append(create_raw_df(warehouse.spark, rows))
    build_warehouse(
        log.read(),
        create_lookup_df(warehouse.spark, [(INCOME_CODE, "economie")]),
        warehouse,
        checks=(),
    )


def roll_back(warehouse, load=BAD):
    return rollback.roll_back_loads(warehouse, month(load), month(load + 1))


def assert_matches_full_rebuild(warehouse):
    panel_df = long_panel(warehouse.raw_log().read())
    models = build_star_models(
        panel_df, warehouse.table("categories_indicateurs").read()
    )
    models |= {
        "built_panel": panel_df,
        "fct_indicateurs_ml": feature_table(wide_panel(panel_df)),
    }
    for name, model_df in models.items():
        assert collect_sorted_rows(
            warehouse.table(name).read(), *model_df.columns
        ) == collect_sorted_rows(model_df), name


def test_rollback_scans_fact_table_and_panel_once(warehouse, reads):
    load_warehouse(
        warehouse,
        [logged(record(1)), logged(record(2), BAD), logged(record(3, code=None), BAD)],
    )
    reads.clear()
    report_df = roll_back(warehouse)
    assert collect_sorted_rows(report_df, "outcome", "old_valeur", "valeur") == [
        ("dropped", 3, None),
        ("restored", 2, 1),
    ]
    assert [
        sum(f"/{name}/" in files for files in reads)
        for name in ("fact_valeurs", "built_panel")
    ] == [1, 1]


def test_rollback_with_nulls_and_duplicates_matches_full_rebuild(warehouse):
    good_records = [
        record(None),
        record(1, code=None),
        record(2, "BBB", 2005, name=None),
    ]
    bad_records = [
        record(3),
        record(3),
        record(None, code=None),
        record(4, year=2005),
        record(5, "BBB", 2006),
        record(6, None),
    ]
    signed_zero_rows = [
        {**logged(record(7, "CCC")), "value": -0.0},
        logged(record(0, "CCC"), BAD),
    ]
    load_warehouse(
        warehouse,
        [
            *map(logged, good_records),
            *(logged(payload, BAD) for payload in bad_records),
            *signed_zero_rows,
        ],
    )
    report_df = roll_back(warehouse)
    assert set(collect_sorted_rows(report_df.drop("inserted_at"))) == {
        ("AAA", 2005, INCOME_CODE, "dropped", 4, None),
        ("AAA", 2020, INCOME_CODE, "restored", 3, None),
        ("AAA", 2020, None, "restored", None, 1),
        ("BBB", 2006, INCOME_CODE, "dropped", 5, None),
        ("CCC", 2020, INCOME_CODE, "restored", 0, 0),
    }
    for df in (report_df, warehouse.table("fact_valeurs").read()):
        assert str(df.filter("valeur = 0").first().valeur) == "0.0"
    assert warehouse.table("raw_quarantine").read().count() == len(bad_records) + 1
    assert_matches_full_rebuild(warehouse)

    tables = [
        warehouse.table(name)
        for name in ("raw_data", "raw_quarantine", "built_panel", "fact_valeurs")
    ]
    versions = [table.version() for table in tables]
    assert roll_back(warehouse, BAD + 5).isEmpty()
    assert [table.version() for table in tables] == versions


def test_resumed_rollback_does_not_treat_saved_values_as_current_facts(
    spark, warehouse, monkeypatch
):
    load_warehouse(warehouse, [logged(record(1)), logged(record(2), BAD)])
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(rollback, "restate_features", lambda *args: 1 / 0)
        roll_back(warehouse)
    warehouse.raw_log().append(create_raw_df(spark, [logged(record(2), BAD + 1)]))
    assert collect_sorted_rows(
        roll_back(warehouse), "outcome", "old_valeur", "valeur"
    ) == [("superseded", 2, 2)]
    assert_matches_full_rebuild(warehouse)
