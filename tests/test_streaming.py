"""Test that streaming results match batch results across out-of-order data, restarts and replayed batches."""

import random
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from almanark import schemas
from almanark.ingest.records import flat_fields
from almanark.plans.restart_drill import SimulatedCrashError, CrashDuringWriteTable
from almanark.queries import streams_sql, warehouse_sql
from almanark.sources.inputs import read_lookup, table_location
from almanark.sources.table import Table
from almanark.streaming.pages import (
    ingest_continuously,
    monitor_health,
    track_completion,
)
from almanark.streaming.panel import (
    maintain_panel,
    maintain_star,
    raise_revision_alerts,
)
from almanark.streaming.runner import start_job, stream_parquet, stream_table
from tests import awkward, builders
from tests.builders import logged, create_lookup_df, month, page, create_raw_df, record
from tests.comparing import assert_table_equal, collect_sorted_rows, run_sql

SCHEMAS = {
    "pages": (builders.PAGES, schemas.PAGES),
    "raw": (builders.RAW_SCHEMA, schemas.RAW_DATA),
}


class FileStreamHarness:
    """Write files to a source directory and restart the streaming job after each one."""

    def __init__(self, warehouse, job, kind):
        self.folder = Path(warehouse.location).with_name("arrivals")
        self.folder.mkdir()
        self.arrow_schema, schema = SCHEMAS[kind]
        self.run = lambda: job(
            stream_parquet(warehouse.spark, self.folder, schema), warehouse
        ).awaitTermination()
        self.numbers = count()

    def deliver(self, rows):
        pq.write_table(
            builders.table(rows, self.arrow_schema),
            self.folder / f"{next(self.numbers)}.parquet",
        )
        self.run()

    def deliver_roughly(self, rows, monkeypatch):
        """Write the rows in random order to three overlapping files, crashing the second batch after one commit."""
        rows = random.Random(11).sample(rows, len(rows))
        original_commit = Table._commit

        def commit_then_crash(table, name):
            original_commit(table, name)
            raise OSError("crash made up for the test")

        self.deliver(rows[::3])
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="crash made up"
        ):
            patch.setattr(Table, "_commit", commit_then_crash)
            self.deliver(rows[1::3])
        self.deliver(rows[2::3] + rows[::10])


def make_star_schema_job(lookup_df):
    return lambda raw_df, warehouse: maintain_star(raw_df, lookup_df, warehouse)


@pytest.mark.parametrize(
    ("job", "kind", "table", "sql"),
    [
        (monitor_health, "pages", "fetch_health", streams_sql.STREAM_FETCH_HEALTH),
        (
            track_completion,
            "pages",
            "fetch_status",
            streams_sql.STREAM_FETCH_COMPLETION,
        ),
        (maintain_panel, "raw", "current_panel", streams_sql.STREAM_CURRENT_PANEL),
        (
            raise_revision_alerts,
            "raw",
            "revision_alerts",
            streams_sql.STREAM_REVISION_ALERTS,
        ),
    ],
    ids=["health", "completion", "panel", "alerts"],
)
def test_stream_output_matches_reference_sql(
    warehouse, awkward_data, monkeypatch, job, kind, table, sql
):
    FileStreamHarness(warehouse, job, kind).deliver_roughly(
        awkward.pages() if kind == "pages" else awkward.generate_raw_rows(), monkeypatch
    )
    expected = run_sql(sql, awkward_data)
    assert_table_equal(
        warehouse.table(table).read().select(expected.column_names), expected
    )


def test_ingest_appends_new_records_exactly_once(warehouse, awkward_data, monkeypatch):
    raw_log = warehouse.raw_log(table_location(awkward_data, "raw_data"))
    FileStreamHarness(warehouse, ingest_continuously, "pages").deliver_roughly(
        awkward.pages(), monkeypatch
    )
    appended_df = raw_log.written_since(1).select("row_hash", *flat_fields())
    assert_table_equal(
        appended_df, run_sql(streams_sql.STREAM_PAGE_INGEST, awkward_data)
    )


def test_incremental_star_schema_matches_full_build(
    spark, warehouse, awkward_data, monkeypatch
):
    FileStreamHarness(
        warehouse, make_star_schema_job(read_lookup(spark, awkward_data)), "raw"
    ).deliver_roughly(awkward.generate_raw_rows(), monkeypatch)
    for table_name in ("fact_valeurs", "dim_annee", "dim_pays", "dim_indicateur"):
        actual_df = warehouse.table(table_name).read().drop("country_name")
        assert_table_equal(
            actual_df,
            run_sql(getattr(warehouse_sql, table_name.upper()), awkward_data).select(
                actual_df.columns
            ),
        )
    current_names = collect_sorted_rows(
        run_sql(warehouse_sql.STG_INDICATEURS, awkward_data), "pays_code", "pays_nom"
    )
    assert set(
        collect_sorted_rows(
            warehouse.table("dim_pays").read(), "countryiso3code", "country_name"
        )
    ) <= set(current_names)


def test_records_are_buffered_until_fetch_completes(warehouse):
    harness = FileStreamHarness(warehouse, ingest_continuously, "pages")
    raw_log = warehouse.raw_log()
    harness.deliver(
        [page([record(2)], 2, 2), page([record(3)], 1, 2, code="NEVER ENDS")]
    )
    assert not raw_log.exists()
    harness.deliver([page([record(1), record(2)], 1, 2)])
    assert collect_sorted_rows(raw_log.read(), "value", "inserted_at") == [
        (1, month(20)),
        (2, month(20)),
    ]


def test_late_stale_version_does_not_restore_fact_or_country_name(spark, warehouse):
    harness = FileStreamHarness(
        warehouse, make_star_schema_job(create_lookup_df(spark, [])), "raw"
    )

    def collect_values_and_names():
        facts_df, countries_df = (
            warehouse.table(name).read() for name in ("fact_valeurs", "dim_pays")
        )
        return collect_sorted_rows(facts_df, "valeur"), collect_sorted_rows(
            countries_df, "country_name"
        )

    harness.deliver(
        [
            logged(record(1, name="Zland"), 1),
            logged(record(2, year=2019, name="Aland"), 1),
        ]
    )
    harness.deliver([logged(record(None, name=None), 2)])
    assert collect_values_and_names() == ([(2,)], [("Aland",)])
    harness.deliver(
        [logged(record(9, name="Older"), 0), logged(record(2, year=2019, name=None), 2)]
    )
    assert collect_values_and_names() == ([(2,)], [(None,)])


def test_late_version_retracts_alert(warehouse):
    harness = FileStreamHarness(warehouse, raise_revision_alerts, "raw")
    alerts_table = warehouse.table("revision_alerts")
    harness.deliver([logged(record(100), 0), logged(record(116), 2)])
    assert collect_sorted_rows(alerts_table.read(), "kind", "previous_valeur") == [
        ("jump", 100)
    ]
    harness.deliver([logged(record(108), 1)])
    assert collect_sorted_rows(alerts_table.read()) == []


def test_stream_reads_log_created_after_query_start(spark, warehouse):
    raw_log = warehouse.raw_log()
    state_location = warehouse.stream_state("source")
    query = maintain_panel(
        stream_table(raw_log, state_location, files_per_batch=4),
        warehouse,
        interval="200 milliseconds",
    )
    try:
        for load in (1, 2):
            raw_log.append(create_raw_df(spark, [logged(record(load), load)]))
            query.processAllAvailable()
    finally:
        query.stop()
    maintain_panel(stream_table(raw_log, state_location), warehouse).awaitTermination()
    assert collect_sorted_rows(warehouse.table("current_panel").read(), "valeur") == [
        (2,)
    ]


def test_stream_skips_uncommitted_appends_and_compactions(spark, warehouse):
    raw_log = warehouse.raw_log()

    def consume_new_values(job):
        received_rows = []
        state_location = warehouse.stream_state(job)
        query = start_job(
            stream_table(raw_log, state_location),
            lambda batch_df: received_rows.extend(
                collect_sorted_rows(batch_df, "value")
            ),
            state_location,
            None,
        )
        query.awaitTermination()
        return sorted(value for (value,) in received_rows)

    def make_df(*values):
        return create_raw_df(spark, [logged(record(value)) for value in values])

    raw_log.append(make_df(1, 2))
    with pytest.raises(SimulatedCrashError):
        CrashDuringWriteTable(spark, raw_log.location, raw_log.schema).append(
            make_df(*range(100, 120))
        )
    assert consume_new_values("early") == [1, 2]
    raw_log.append(make_df(3))
    raw_log.replace(raw_log.read().filter("value != 2"))
    raw_log.append(make_df(4))
    assert (consume_new_values("early"), consume_new_values("late")) == (
        [3, 4],
        [1, 3, 4],
    )


def test_batch_handlers_use_aqe_and_preserve_session_config(
    spark, awkward_data, tmp_path, capsys
):
    original_conf = spark.conf.getAll
    counts_df = (
        stream_parquet(spark, table_location(awkward_data, "api_pages"), schemas.PAGES)
        .groupBy("code")
        .count()
    )

    def process_batch(batch_df):
        batch_df.groupBy("count").count().explain()
        batch_df.count()

    start_job(counts_df, process_batch, str(tmp_path), None).awaitTermination()
    assert "AdaptiveSparkPlan" in capsys.readouterr().out
    assert spark.conf.getAll == original_conf
