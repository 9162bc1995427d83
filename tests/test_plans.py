"""Tests for warehouse builds, refreshes, merges and compaction, and the CLI commands that run them."""

from dataclasses import astuple

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from almanark import cli
from almanark.models.expectations import DECLARED_CHECKS
from almanark.models.features import feature_table
from almanark.models.staging import long_panel
from almanark.models.star import fact_table
from almanark.models.wide import wide_panel
from almanark.operators.checks import NotNull
from almanark.plans import refresh, rollback
from almanark.plans.build import (
    build_warehouse,
    build_results_to_df,
    build_star_models,
    store_features,
)
from almanark.plans.catalog import MARTS
from almanark.plans.compaction import compact_log, deduplicate_log
from almanark.plans.incremental import merge_facts, refresh_features
from almanark.plans.warehouse import Warehouse
from almanark.queries import ingestion_sql, warehouse_sql
from almanark.queries.history import panel_as_of
from almanark.queries.warehouse import full_refresh
from almanark.sources.inputs import (
    read_lookup,
    read_pages,
    read_raw_data,
    table_location,
)
from almanark.sources.keyed import KeyedTable
from tests.builders import (
    INCOME_CODE,
    write_input_tables,
    logged,
    create_lookup_df,
    month,
    page,
    create_pages_df,
    create_raw_df,
    record,
    make_response_row,
)
from tests.comparing import assert_table_equal, collect_sorted_rows, run_sql

VALID_ROWS = [
    logged(record(100, year=2000)),
    logged(record(110, year=2001)),
    logged(record(None, "BBB")),
]
LOOKUP_ROWS = [(INCOME_CODE, "economie")]


def build(spark, warehouse, rows, lookup_rows=LOOKUP_ROWS, **options):
    results = build_warehouse(
        create_raw_df(spark, rows),
        create_lookup_df(spark, lookup_rows),
        warehouse,
        **options,
    )
    return {result.relation: astuple(result)[2:] for result in results}


def test_build_is_idempotent_and_failed_panel_check_leaves_marts_unchanged(
    spark, warehouse
):
    results = build(spark, warehouse, VALID_ROWS)
    assert list(results.values()) == [
        ("ok", n_rows, 0) for n_rows in (1, 3, 3, 3, 2, 1, 2, 2)
    ]
    assert build(spark, warehouse, VALID_ROWS) == results

    failed_results = build(spark, warehouse, [logged(record(1, code=None))])
    assert list(failed_results.values()) == [
        ("ok", 1, 0),
        ("failed", 1, 1),
        *[("skipped", None, None)] * 6,
    ]
    assert warehouse.table("fact_valeurs").read().count() == 2


def test_failed_wide_check_skips_only_features_and_failed_mart_check_skips_nothing(
    spark, warehouse
):
    stricter_checks = [*DECLARED_CHECKS, NotNull("int_indicateurs", "PIB")]
    results = build(
        spark,
        warehouse,
        VALID_ROWS,
        [*LOOKUP_ROWS, (INCOME_CODE, "other")],
        checks=stricter_checks,
    )
    assert {name: result for name, result in results.items() if result[0] != "ok"} == {
        "int_indicateurs": ("failed", 3, 1),
        "dim_indicateur": ("failed", 2, 3),
        "fct_indicateurs_ml": ("skipped", None, None),
    }
    failures_table = warehouse.table("check_failures")
    assert collect_sorted_rows(
        failures_table.read().filter("model = 'int_indicateurs'"),
        "failures",
        "pays_code",
        "annee",
    ) == [
        (3, "AAA", 2000),
        (3, "AAA", 2001),
        (3, "BBB", 2020),
    ]
    build(spark, warehouse, VALID_ROWS)
    assert failures_table.read().isEmpty()


def test_dimensions_and_panel_row_count_share_one_scan(spark, warehouse, reads):
    build(spark, warehouse, VALID_ROWS)
    # The other four scans are for the fact table, the feature table and the checks on the two views.
    assert sum("/built_panel/" in files for files in reads) == 5


@pytest.mark.parametrize(
    "sent",
    [
        [],
        [
            record(1),
            record(1),
            record(2, year=2001, name="Zland"),
            record(None, "BBB", 1999, None, None),
        ]
        + [
            record(3, None),
            record(4, "CCC", None),
            record(5, name=None, indicator={"id": "X", "value": None}),
        ],
    ],
)
def test_stored_star_schema_matches_models_on_nulls_duplicates_and_empty_input(
    spark, warehouse, sent
):
    rows = list(map(logged, sent))
    results = build(spark, warehouse, rows, LOOKUP_ROWS * 2, checks=())
    panel_df = long_panel(create_raw_df(spark, rows))
    assert results["stg_indicateurs"] == ("ok", panel_df.count(), 0)
    for name, model_df in build_star_models(
        panel_df, create_lookup_df(spark, LOOKUP_ROWS * 2)
    ).items():
        assert collect_sorted_rows(warehouse.table(name).read()) == collect_sorted_rows(
            model_df
        )


def test_refresh_matches_full_build_of_updated_log(
    spark, warehouse, sample_data, tmp_path
):
    lookup_df = read_lookup(spark, sample_data)
    history_path = table_location(sample_data, "raw_data")
    log_result, *build_results = refresh.refresh_warehouse(
        warehouse, read_pages(spark, sample_data), lookup_df, history_path
    )
    n_rows = (
        pq.read_metadata(history_path).num_rows
        + run_sql(ingestion_sql.INCREMENTAL_INGEST, sample_data).num_rows
    )
    assert astuple(log_result) == ("raw_data", "table", "ok", n_rows, 0)

    updated_dir = write_input_tables(
        tmp_path,
        warehouse.raw_log().read().toArrow().to_pylist(),
        lookup=collect_sorted_rows(lookup_df),
    )
    assert_table_equal(
        build_results_to_df(spark, build_results),
        run_sql(warehouse_sql.WAREHOUSE_BUILD, updated_dir),
    )


def test_refresh_skips_build_when_no_records_are_fetched(spark, tmp_path):
    data_dir = write_input_tables(
        tmp_path, VALID_ROWS, [make_response_row(None, status=None)], LOOKUP_ROWS
    )
    statuses = collect_sorted_rows(
        full_refresh(spark, data_dir), "status", "row_count", "failed_checks"
    )
    assert statuses == [("failed", 3, 0), *[("skipped", None, None)] * 8]


def test_refresh_retries_after_ingestion_error(spark, warehouse, monkeypatch):
    original_ingest = refresh.ingest_pages
    errors = [OSError("storage is down")]

    def flaky_ingest(*args):
        if errors:
            raise errors.pop()
        return original_ingest(*args)

    monkeypatch.setattr(refresh, "ingest_pages", flaky_ingest)
    assert (
        refresh.ingest_into(
            warehouse, create_pages_df(spark, [page([record(1)])])
        ).n_appended
        == 1
    )


def test_fact_merge_matches_full_build_and_is_idempotent(
    spark, warehouse, awkward_data
):
    raw_df = read_raw_data(spark, awkward_data)
    is_recent = col("inserted_at") >= lit(month(11))
    warehouse.publish_table(
        "fact_valeurs", fact_table(long_panel(raw_df.filter(~is_recent)))
    )
    assert set(
        collect_sorted_rows(merge_facts(raw_df.filter(is_recent), warehouse), "action")
    ) == {("insert",), ("update",), ("delete",)}
    assert merge_facts(raw_df.filter(is_recent), warehouse).isEmpty()
    assert collect_sorted_rows(
        warehouse.table("fact_valeurs").read()
    ) == collect_sorted_rows(fact_table(long_panel(raw_df)))


def test_interrupted_feature_refresh_can_be_retried(
    spark, warehouse, awkward_data, monkeypatch
):
    raw_df = read_raw_data(spark, awkward_data)
    is_recent = col("inserted_at") >= lit(month(15))
    store_features(
        warehouse.table("built_panel").replace(long_panel(raw_df.filter(~is_recent))),
        warehouse,
    )
    original_merge = KeyedTable.merge

    def merge_then_fail(table, changes):
        original_merge(table, changes)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(KeyedTable, "merge", merge_then_fail)
        refresh_features(raw_df.filter(is_recent), warehouse)
    assert not refresh_features(raw_df.filter(is_recent), warehouse).isEmpty()
    assert refresh_features(raw_df.filter(is_recent), warehouse).isEmpty()
    assert collect_sorted_rows(
        warehouse.table("fct_indicateurs_ml").read()
    ) == collect_sorted_rows(feature_table(wide_panel(long_panel(raw_df))))


def test_compaction_drops_only_consecutive_duplicate_loads(spark):
    cases = {
        "same": (["A", "A", "A"], [0]),
        "back": (["A", "B", "A"], [0, 1, 2]),
        "sets": (["AB", "BAA", "A", "AB"], [0, 2, 3]),
        None: (["AB", "AC", "BC", "BC"], [0, 1, 2]),
    }
    rows, expected = [], []
    for country, (loads, retained_loads) in cases.items():
        rows += [
            logged(record(ord(value), country), load)
            for load, values in enumerate(loads)
            for value in values
        ]
        expected += [
            logged(record(ord(value), country), load)
            for load in retained_loads
            for value in set(loads[load])
        ]
    key_columns = ("row_hash", "inserted_at")
    assert collect_sorted_rows(
        deduplicate_log(create_raw_df(spark, rows)), *key_columns
    ) == collect_sorted_rows(create_raw_df(spark, expected), *key_columns)


def test_compaction_preserves_panel_and_is_idempotent(spark, warehouse, awkward_data):
    log = warehouse.raw_log(table_location(awkward_data, "raw_data"))
    panel_rows = collect_sorted_rows(long_panel(log.read()))
    assert log.read().count() > compact_log(log).count() == compact_log(log).count()
    assert collect_sorted_rows(long_panel(log.read())) == panel_rows


def test_each_snapshot_can_be_read_independently(spark, awkward_data):
    snapshot_dirs = sorted(
        {
            file.rsplit("/", 1)[0]
            for file in panel_as_of(spark, awkward_data).inputFiles()
        }
    )
    timestamps = [
        collect_sorted_rows(spark.read.parquet(snapshot_dir).select("as_of").distinct())
        for snapshot_dir in snapshot_dirs
    ]
    assert timestamps == [[(month(0),)], [(month(6),)], [(month(12),)]]


@pytest.fixture
def command_line(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    return lambda *args: cli.main([str(arg) for arg in args])


def test_refresh_command_builds_a_warehouse_that_another_session_can_query(
    spark, command_line, tmp_path, capsys
):
    write_input_tables(tmp_path, VALID_ROWS, [page([record(121, year=2002)])])
    args = ["--warehouse", tmp_path / "out", "--history", tmp_path / "raw_data.parquet"]
    reports = []
    for _ in range(2):
        assert (
            command_line("refresh", *args, "--pages", tmp_path / "api_pages.parquet")
            == 0
        )
        reports.append(capsys.readouterr().out)
    assert reports[0] == reports[1] and "fct_indicateurs_ml" in reports[0]

    other_session = spark.newSession()
    assert [
        other_session.table(f"almanark.{name}").count()
        for name in ("stg_indicateurs", *MARTS)
    ] == [4, 4, 2, 1, 3, 3]
    Warehouse(other_session, tmp_path / "out").attach()
    assert collect_sorted_rows(
        other_session.sql(
            "SELECT croissance_pib_hab_pct FROM fct_indicateurs_ml WHERE annee = 2002"
        )
    ) == [(10.0,)]


def test_failed_commands_print_report_and_exit_nonzero(command_line, tmp_path, capsys):
    write_input_tables(
        tmp_path, [logged(record(1, code=None))], [make_response_row("<html>")]
    )
    args = ["--warehouse", tmp_path / "out", "--history", tmp_path / "raw_data.parquet"]
    assert command_line("ingest", *args, "--pages", tmp_path / "api_pages.parquet") == 1
    assert "failed" in capsys.readouterr().out
    assert command_line("build", *args) == 1
    report = capsys.readouterr().out
    assert (
        "skipped" in report
        and "|stg_indicateurs|not_null|indicateur_code|1|" in report.replace(" ", "")
    )


def test_refresh_prints_report_after_exhausting_retries(
    command_line, tmp_path, capsys, monkeypatch
):
    monkeypatch.setattr(refresh.time, "sleep", lambda seconds: None)
    monkeypatch.setattr(refresh, "ingest_pages", lambda *args: 1 / 0)
    assert command_line("refresh", "--warehouse", tmp_path) == 1
    report = capsys.readouterr().out
    assert "division by zero" in report and report.count("skipped") == 8


def test_panel_stream_consumes_log_rows_written_by_ingest_stream(
    spark, command_line, tmp_path
):
    write_input_tables(tmp_path, VALID_ROWS, [page([record(121, year=2001)])])
    args = ["--warehouse", tmp_path / "out", "--history", tmp_path / "raw_data.parquet"]
    assert command_line("stream", "panel", *args) == 0
    assert (
        command_line(
            "stream", "ingest", *args, "--pages", tmp_path / "api_pages.parquet"
        )
        == 0
    )
    assert command_line("compact", *args) == 0
    assert command_line("stream", "panel", *args) == 0
    panel_df = Warehouse(spark, tmp_path / "out").table("current_panel").read()
    assert collect_sorted_rows(panel_df, "annee", "valeur") == [
        (2000, 100),
        (2001, 121),
        (2020, None),
    ]


def test_update_command_matches_full_build(command_line, warehouse, tmp_path, capsys):
    new_records = [
        record(None, year=2000),
        record(7, "NEW", 2005, "NEW.CODE"),
        record(None, "BBB", name="Renamed"),
    ]
    write_input_tables(tmp_path, VALID_ROWS, [page(new_records)])
    warehouse_args = ("--warehouse", warehouse.location)
    assert (
        command_line(
            "build", *warehouse_args, "--history", tmp_path / "raw_data.parquet"
        )
        == 0
    )
    assert (
        command_line(
            "ingest", *warehouse_args, "--pages", tmp_path / "api_pages.parquet"
        )
        == 0
    )
    assert command_line("update", *warehouse_args, "--since", "2026-01-01") == 0
    assert "fact_valeurs {'delete': 1, 'insert': 1}" in capsys.readouterr().out

    updated_marts = [
        collect_sorted_rows(warehouse.table(name).read()) for name in MARTS
    ]
    assert command_line("build", *warehouse_args) == 0
    assert updated_marts == [
        collect_sorted_rows(warehouse.table(name).read()) for name in MARTS
    ]


def test_interrupted_rollback_resumes_and_is_idempotent(
    spark, command_line, warehouse, monkeypatch
):
    bad_records = [
        record(5, year=2001, name="Wrong"),
        record(6, "GONE", 2005, "GONE.CODE"),
        record(7, year=2000),
    ]
    bad_rows = [
        logged(payload, 12)
        for payload in [
            *bad_records,
            bad_records[0],
            record(8, None),
            record(9, year=2003),
        ]
    ]
    log = warehouse.raw_log()
    log.append(
        create_raw_df(
            spark, [*VALID_ROWS, *bad_rows, logged(record(120, year=2000), 13)]
        )
    )
    build_warehouse(log.read(), create_lookup_df(spark, LOOKUP_ROWS), warehouse)
    for target, attribute in ((type(log), "replace"), (rollback, "restate_features")):
        with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
            patch.setattr(target, attribute, lambda *args, **kwargs: 1 / 0)
            rollback.roll_back_loads(warehouse, month(12), month(13))
    period_args = ("--since", "2026-01-01", "--until", "2026-02-01")
    assert (
        command_line("rollback", "--warehouse", warehouse.location, *period_args) == 0
    )

    tables = [warehouse.table(name) for name in (*MARTS, "raw_data", "raw_quarantine")]
    versions = [table.version() for table in tables]
    assert collect_sorted_rows(
        rollback.roll_back_loads(warehouse, month(12), month(13)).drop(
            "indicateur_code"
        )
    ) == [
        ("AAA", 2000, "superseded", month(13), 120, 120),
        ("AAA", 2001, "restored", month(0), 5, 110),
        ("AAA", 2003, "dropped", None, 9, None),
        ("GONE", 2005, "dropped", None, 6, None),
    ]
    assert [table.version() for table in tables] == versions
    assert collect_sorted_rows(tables[-1].read(), "row_hash") == sorted(
        (row["row_hash"],) for row in bad_rows
    )

    panel_df = long_panel(log.read())
    other_session = spark.newSession()
    rebuilt_models = build_star_models(
        panel_df, create_lookup_df(spark, LOOKUP_ROWS)
    ) | {"fct_indicateurs_ml": feature_table(wide_panel(panel_df))}
    for name, model_df in rebuilt_models.items():
        assert collect_sorted_rows(
            other_session.table(f"almanark.{name}")
        ) == collect_sorted_rows(model_df)


def test_query_options_are_applied_or_rejected(command_line, warehouse, tmp_path):
    data_args = (
        "--data",
        write_input_tables(tmp_path, [*VALID_ROWS, logged(record(1, year="2021Q3"))]),
    )
    for sink in ("append_sink", "materialize_table"):
        assert (
            command_line("query", sink, *data_args, "--keep", warehouse.location) == 0
        )
    assert [
        warehouse.table(name).read().count() for name in ("raw_data", "wide_panel")
    ] == [4, 3]
    with pytest.raises(SystemExit, match="--keep has no effect"):
        command_line("query", "series_gaps", *data_args, "--keep", warehouse.location)
    with pytest.raises(Exception, match="not a four-digit year: 2021Q3"):
        command_line("query", "strict_cast", *data_args, "--strict-years")


def test_query_command_writes_output_and_retains_tables(
    command_line, warehouse, tmp_path
):
    path_args = [
        "--data",
        write_input_tables(tmp_path, VALID_ROWS),
        "--output",
        tmp_path / "out",
        "--keep",
        warehouse.location,
    ]
    assert command_line("query", "dim_annee", *path_args) == 0
    assert collect_sorted_rows(pq.read_table(tmp_path / "out"), "annee") == [
        (2000,),
        (2001,),
        (2020,),
    ]
    assert warehouse.attach() == ["dim_annee"]
