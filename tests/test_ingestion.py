"""Tests for API pagination, record ingestion and crash recovery."""

import io
import json
import random
import urllib.error
import urllib.request
import urllib.response
from pathlib import Path

import pytest
from pyspark.sql.functions import spark_partition_id

from almanark.ingest import audits, discovery
from almanark.ingest.envelopes import read_envelopes
from almanark.ingest.fetches import review_pages, resolve_fetch_states
from almanark.ingest.loader import NoRecordsError, ingest_pages
from almanark.ingest.lookback import get_latest_rows
from almanark.ingest.paging import RecordedService, land_pages, plan_run
from almanark.models.staging import long_panel
from almanark.plans import refresh
from almanark.plans.restart_drill import SimulatedCrashError, CrashDuringWriteTable
from almanark.queries.ingestion import (
    fetch_indicators,
    fingerprint_audit,
    incremental_ingest,
    json_load_inferred,
    lookback_shortfall,
    paged_api_scan,
)
from almanark.queries.steps import check_not_empty
from almanark.sources.inputs import read_pages, read_raw_data
from almanark.sources.service import LiveService, http_get
from tests.builders import (
    write_input_tables,
    compute_record_hash,
    logged,
    month,
    page,
    create_pages_df,
    create_raw_df,
    record,
    make_response_row,
)
from tests.comparing import collect_sorted_rows


def create_ingestion_runs(spark, batches):
    """Create a single-page run for each batch of values, all with the same observation key."""
    return [
        create_pages_df(spark, [page([record(value) for value in batch], run=run)])
        for run, batch in enumerate(batches)
    ]


@pytest.mark.parametrize(
    ("batches", "n_logged", "current"),
    [
        ([[10], [10]], 1, 10),
        ([[10], [20], [10]], 2, 20),
        ([[10, 10, 20]], 3, 20),
        ([[10], [None]], 2, None),
    ],
)
def test_successive_loads(spark, warehouse, batches, n_logged, current):
    raw_log = warehouse.raw_log()
    for pages_df in create_ingestion_runs(spark, batches):
        ingest_pages(pages_df, raw_log)
    assert raw_log.read().count() == n_logged
    assert collect_sorted_rows(long_panel(raw_log.read()), "valeur") == [(current,)]


@pytest.mark.parametrize("job", [fetch_indicators, incremental_ingest])
def test_float_date_is_not_coerced_to_year(spark, tmp_path, job):
    dates = [2019.0, 2019, "2019", "2019.0", 2019.5, 10**20, True, None]
    source_records = [record(index, date=date) for index, date in enumerate(dates)]
    loaded_df = job(spark, write_input_tables(tmp_path, pages=[page(source_records)]))
    expected = ["2019.0", "2019", "2019", "2019.0", "2019.5", str(10**20), "true", None]
    assert collect_sorted_rows(loaded_df, "value", "date") == list(enumerate(expected))


def test_repeated_load_writes_nothing(spark, warehouse):
    raw_log, [pages_df] = warehouse.raw_log(), create_ingestion_runs(spark, [[1, 2]])
    ingest_pages(pages_df, raw_log)
    files_before = sorted(Path(raw_log.location).rglob("*"))
    rerun = ingest_pages(pages_df, raw_log)
    assert collect_sorted_rows(rerun.runs, "fetched", "appended", "outcome") == [
        (2, 0, "unchanged")
    ]
    assert sorted(Path(raw_log.location).rglob("*")) == files_before


def test_run_without_records_is_reported_and_creates_no_log(spark, warehouse, caplog):
    raw_log = warehouse.raw_log()
    ingestion = ingest_pages(
        create_pages_df(spark, [make_response_row("<html>", status=503)]), raw_log
    )
    assert collect_sorted_rows(ingestion.runs, "fetched", "appended", "outcome") == [
        (0, 0, "failed")
    ]
    assert "1 runs failed" in caplog.text
    assert not Path(raw_log.location).exists()


def test_check_not_empty_raises_when_no_records_are_fetched(spark, empty_data):
    with pytest.raises(NoRecordsError):
        check_not_empty(spark, empty_data)


def test_unknown_fields_are_hashed_and_preserved(spark, warehouse):
    source_record = record(1, source={"method": ["a", {"deep": "é"}]})
    raw_log = warehouse.raw_log()
    ingest_pages(create_pages_df(spark, [page([source_record])]), raw_log)
    [(row_hash, payload)] = collect_sorted_rows(raw_log.read(), "row_hash", "payload")
    assert (row_hash, json.loads(payload)) == (
        compute_record_hash(source_record),
        source_record,
    )


def test_duplicate_json_key_uses_last_value(spark, warehouse):
    pages_df = create_pages_df(
        spark, [make_response_row('[{"total": 1}, [{"value": 1, "value": 2}]]')]
    )
    appended_df = ingest_pages(pages_df, warehouse.raw_log()).appended
    assert collect_sorted_rows(appended_df, "row_hash", "value") == [
        (compute_record_hash({"value": 2}), 2.0)
    ]


def test_unreadable_log_aborts_load(spark, warehouse):
    raw_log, (first_run_df, second_run_df) = warehouse.raw_log(), create_ingestion_runs(
        spark, [[1], [2]]
    )
    ingest_pages(first_run_df, raw_log)
    # Add a deliberately corrupt Parquet file.
    (Path(raw_log.folders()[0]) / "broken.parquet").write_text("not Parquet at all")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        ingest_pages(second_run_df, raw_log)
    assert raw_log.version() == 1


def test_double_overflow_is_stored_as_null(spark, warehouse):
    body = '[{"total": 1}, [{"date": "an \\"Infinity\\"", "value": 1e999, "low": [-1e999]}]]'
    appended_df = ingest_pages(
        create_pages_df(spark, [make_response_row(body)]), warehouse.raw_log()
    ).appended
    assert collect_sorted_rows(appended_df, "date", "value") == [
        ('an "Infinity"', None)
    ]


def test_lookback_shortfall_matches_sequential_loads(spark, tmp_path):
    existing_rows = [logged(record(1), 0), logged(record(2), 1)]
    runs = {20: [3], 21: [1, 1, 4], 22: [1, 2, 3], 23: [1, 4]}
    log_entries, expected = [
        (-load, row["row_hash"]) for load, row in enumerate(existing_rows)
    ], []
    for run, values in runs.items():
        hashes = [compute_record_hash(record(value)) for value in values]
        known_hashes, lookback_hashes = (
            {row_hash for _, row_hash in rows}
            for rows in (log_entries, sorted(log_entries)[:2])
        )
        expected.append(
            (
                month(run),
                len(values),
                *(
                    sum(h in hash_set for h in hashes)
                    for hash_set in (known_hashes, known_hashes - lookback_hashes)
                ),
            )
        )
        log_entries += [
            (-run, row_hash) for row_hash in hashes if row_hash not in lookback_hashes
        ]
    pages = [page(list(map(record, values)), run=run) for run, values in runs.items()]
    assert (
        collect_sorted_rows(
            lookback_shortfall(
                spark, write_input_tables(tmp_path, existing_rows, pages), 2
            )
        )
        == expected
    )


def test_audit_accepts_ingested_rows_and_detects_modified_values(
    spark, warehouse, tmp_path
):
    raw_log = warehouse.raw_log()
    simple_records = [
        record(2.5e12),
        record(0.1),
        record(None, name='"A\\'),
        {**record(3), "value": 3.0},
        record(2),
    ]
    raw_log.append(
        create_raw_df(
            spark, map(logged, [*simple_records, record(1e-7), record(5, name="Åland")])
        )
    )
    ingest_pages(
        create_pages_df(spark, [page([record("3", note="kept"), record(2, "BBB")])]),
        raw_log,
    )
    assert collect_sorted_rows(
        audits.find_unverified_rows(raw_log.read()), "value"
    ) == [(1e-7,), (5.0,)]

    modified_df = raw_log.read().replace(2.0, 20.0, "value")
    for name, df, n_altered in (
        ("sound", raw_log.read(), 0),
        ("edited", modified_df, 1),
    ):
        df.write.parquet(str(tmp_path / name / "raw_data.parquet"))
        audit_df = fingerprint_audit(spark, str(tmp_path / name))
        assert collect_sorted_rows(audit_df) == [
            (month(0), 7, n_altered),
            (month(20), 2, n_altered),
        ]


def test_pages_are_read_in_small_batches_in_any_session(plain_spark, tmp_path):
    input_dir = write_input_tables(
        tmp_path,
        [logged(record(1))] * 80,
        [page([], page_number) for page_number in range(80)],
    )

    def count_input_batches(df):
        df.collect()
        columnar_to_row = df._jdf.queryExecution().executedPlan().child()
        return columnar_to_row.metrics().apply("numInputBatches").value()

    pages_df = read_pages(plain_spark, input_dir)
    assert pages_df.sparkSession is plain_spark
    assert (
        count_input_batches(pages_df),
        count_input_batches(read_raw_data(plain_spark, input_dir)),
    ) == (10, 1)


def test_large_fetch_avoids_partition_skew_without_broadcast_or_aqe(plain_spark):
    plain_spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    plain_spark.conf.set("spark.sql.adaptive.enabled", "false")
    pages_df = create_pages_df(
        plain_spark,
        [
            page([record(page_number)], page_number, 2000)
            for page_number in range(1, 2001)
        ],
    )
    partition_sizes = collect_sorted_rows(
        review_pages(pages_df).accepted.groupBy(spark_partition_id()).count(), "count"
    )
    assert sum(size for (size,) in partition_sizes) == 2000 and max(partition_sizes) < (
        500,
    )


@pytest.mark.parametrize("limit", [0, 1, 40, 41, 67, 119, 120, 500])
def test_get_latest_rows_matches_full_sort(spark, limit):
    rng = random.Random(1)
    hashes = [
        "",
        "a",
        "aaaa",
        "aaaa1",
        "aaaa2",
        "aaab",
        "é",
        *(f"{rng.getrandbits(32):x}" for _ in range(9)),
    ]
    rows = [
        {"row_hash": rng.choice(hashes), "inserted_at": month(index % 3)}
        for index in range(120)
    ]
    sorted_rows = sorted(
        rows, key=lambda row: (-row["inserted_at"].timestamp(), row["row_hash"])
    )
    assert collect_sorted_rows(
        get_latest_rows(create_raw_df(spark, rows), limit)
    ) == sorted(tuple(row.values()) for row in sorted_rows[:limit])


def test_discarded_fetches_and_count_mismatches_are_reported(spark, warehouse, caplog):
    pages = [
        page([record(1)], total=2, code="SHORT"),
        page([], 1, 2, code="CUT"),
        make_response_row("{}", code="ODD"),
    ]
    review_pages(create_pages_df(spark, pages), warehouse.table("fetch_report"))
    assert collect_sorted_rows(
        warehouse.table("fetch_report").read(),
        "code",
        "outcome",
        "reason",
        "failed_page",
    ) == [
        ("CUT", "failed", "missing_page", 2),
        ("ODD", "failed", "bad_shape", 1),
        ("SHORT", "mismatch", None, None),
    ]
    assert "discarded for bad_shape" in caplog.text and "announced total" in caplog.text


@pytest.mark.parametrize("block_pages", [1, 3, 1000])
def test_fetch_states_match_sequential_scan_for_any_block_size(spark, block_pages):
    rng, pages, expected = random.Random(3), [], []
    for code in map(str, range(150)):
        page_states = [
            "more",
            *rng.choices(
                ["more", "complete", "failed", "waiting"], [25, 2, 1, 1], k=11
            ),
            "waiting",
        ]
        for page_number, page_state in enumerate(page_states, 1):
            if page_state != "waiting":
                status = 500 if page_state == "failed" else 200
                pages.append(
                    page(
                        [{}, {}],
                        page_number,
                        page_number + (page_state == "more"),
                        code=code,
                        status=status,
                    )
                )
        stop_index, fetch_state = next(
            (index, page_state)
            for index, page_state in enumerate(page_states)
            if page_state != "more"
        )
        good_pages = stop_index + (fetch_state == "complete")
        expected.append((code, fetch_state, good_pages, 2 * good_pages))
    states_df = resolve_fetch_states(
        read_envelopes(create_pages_df(spark, pages + pages[::7])), block_pages
    )
    assert collect_sorted_rows(
        states_df, "code", "state", "good_pages", "n_records"
    ) == sorted(expected)


def test_interrupted_append_leaves_orphan_files_but_commits_no_rows(spark, warehouse):
    raw_log, [pages_df] = warehouse.raw_log(), create_ingestion_runs(
        spark, [[*range(20), 5]]
    )
    raw_log.append(create_raw_df(spark, [logged(record(-1))]))
    with pytest.raises(SimulatedCrashError):
        ingest_pages(
            pages_df, CrashDuringWriteTable(spark, raw_log.location, raw_log.schema)
        )
    assert 0 < spark.read.parquet(*raw_log.unused_folders()).count() < 21
    assert collect_sorted_rows(raw_log.read(), "value") == [(-1.0,)]
    assert ingest_pages(pages_df, raw_log).n_appended == 21


def test_retries_stop_after_three_attempts_five_seconds_apart(monkeypatch):
    events = []
    monkeypatch.setattr(refresh.time, "sleep", events.append)

    def always_fail():
        events.append("attempt")
        raise OSError("storage is down")

    with pytest.raises(refresh.IngestionFailed) as exc_info:
        refresh.with_retries(always_fail)
    assert events == ["attempt", 5.0, "attempt", 5.0, "attempt"]
    assert isinstance(exc_info.value.__cause__, OSError)


def test_live_service_requests_each_page_once(spark, warehouse, tmp_path):
    request_log = tmp_path / "requests"
    responses = {
        ("THREE", 1): (200, '[{"pages": 2, "total": 0}, []]'),
        ("THREE", 2): (200, '[{"pages": 3, "total": 0}, []]'),
        ("THREE", 3): (200, '[{"pages": 3, "total": 0}, []]'),
        ("BREAKS", 1): (200, '[{"pages": 9, "total": 0}, []]'),
        ("BREAKS", 2): (500, "oops"),
    }

    def fake_get(url, timeout):
        with request_log.open("a") as file:
            file.write(f"{url} {timeout}\n")
        return responses.get(
            (url.split("/")[-1].split("?")[0], int(url.split("=")[-1])), (None, None)
        )

    service = LiveService(
        "https://service.invalid/indicator/", connections=2, pause=0, get=fake_get
    )
    fetches_df = plan_run(spark, ["THREE", "BREAKS", "SILENT"], month(0))
    expected = sorted([*responses, ("SILENT", 1)])
    for _ in range(2):
        assert (
            collect_sorted_rows(
                land_pages(fetches_df, service, warehouse.table("api_pages")),
                "code",
                "page",
            )
            == expected
        )
    assert sorted(request_log.read_text().splitlines()) == [
        f"https://service.invalid/indicator/{code}?format=json&per_page=20000&page={page_number} 30.0"
        for code, page_number in expected
    ]


def test_large_live_fetch_uses_few_batches_and_resumes_after_crash(
    spark, warehouse, tmp_path
):
    request_log = tmp_path / "requests"
    recovery_marker = tmp_path / "repaired"

    def fake_get(url, timeout):
        page_number = int(url.split("=")[-1])
        if page_number == 201 and not recovery_marker.exists():
            raise MemoryError("crash made up for the test")
        with request_log.open("a") as file:
            file.write(f"{page_number}\n")
        return 200, (
            '[{"pages": 900, "total": NaN}, []]'
            if page_number == 500
            else '[{"pages": 900, "total": 0}, []]'
        )

    landing_table = warehouse.table("api_pages")
    scan_args = (
        plan_run(spark, ["LONG"], month(0)),
        LiveService("https://service.invalid", pause=0, get=fake_get),
        landing_table,
    )
    with pytest.raises(Exception, match="crash made up"):
        land_pages(*scan_args)
    recovery_marker.touch()
    assert land_pages(*scan_args).count() == landing_table.read().count() == 500
    assert len(landing_table.folders()) == 3
    assert request_log.read_text().split() == [
        str(page_number) for page_number in range(1, 501)
    ]


def test_replay_stops_at_first_failed_or_missing_page(spark, warehouse, tmp_path):
    pages = [
        page([], 1, 5000),
        make_response_row("oops", 2, status=500),
        page([], 3, 5000),
        page([], 1, 9, code="CUT"),
    ]
    scanned_df = paged_api_scan(
        spark, write_input_tables(tmp_path, pages=pages), warehouse.location
    )
    key_columns = ("code", "page", "status")
    assert collect_sorted_rows(scanned_df, *key_columns) == collect_sorted_rows(
        warehouse.table("api_pages").read(), *key_columns
    )
    assert collect_sorted_rows(scanned_df, "page", "status") == [
        (1, 200),
        (1, 200),
        (2, None),
        (2, 500),
    ]


def test_interrupted_scan_resumes_after_last_landed_page(spark, warehouse):
    pages = [page([], page_number, 5, code="A", run=0) for page_number in range(1, 6)]
    landing_table = warehouse.table("api_pages")
    landing_table.append(create_pages_df(spark, pages[:2]))
    land_pages(
        plan_run(spark, ["A"], month(0)),
        RecordedService(create_pages_df(spark, pages)),
        landing_table,
    )
    assert collect_sorted_rows(landing_table.read(), "page") == [
        (1,),
        (2,),
        (3,),
        (4,),
        (5,),
    ]


@pytest.mark.parametrize(
    ("error", "expected"),
    [
        (
            urllib.error.HTTPError("url", 503, "busy", {}, io.BytesIO(b"later")),
            (503, "later"),
        ),
        (urllib.error.URLError("no route"), (None, None)),
        (TimeoutError(), (None, None)),
    ],
)
def test_http_get_converts_request_errors_to_responses(monkeypatch, error, expected):
    def raise_error(url, timeout):
        raise error

    monkeypatch.setattr(urllib.request, "urlopen", raise_error)
    assert http_get("https://service.invalid/A", 1) == expected


def test_http_get_decodes_utf8_and_strips_bom(monkeypatch):
    response = urllib.response.addinfourl(
        io.BytesIO('["é"]'.encode("utf-8-sig")), {}, "url", 200
    )
    monkeypatch.setattr(urllib.request, "urlopen", lambda url, timeout: response)
    assert http_get("https://service.invalid/A", 1) == (200, '["é"]')


def test_schema_inference_detects_rare_nested_and_mixed_type_fields(
    spark, warehouse, tmp_path
):
    rare_record = {
        "a": {"b": {"c": {"d": {"e": True}}}},
        "whole": 10**25,
        "n": 2.0,
        "mixed": {"inner": "x"},
    }
    pages_df = create_pages_df(
        spark,
        [
            page(
                [{"n": 1, "whole": 1, "mixed": 1, "never": None}] * 50
                + [rare_record, None, 3]
            )
        ],
    )
    json_dir = str(tmp_path / "json")
    discovery.export_records(pages_df, json_dir)
    loaded_df = discovery.load_with_detected_schema(
        spark, json_dir, warehouse.table("records")
    )
    assert collect_sorted_rows(loaded_df.select("a.b.c.d.e").dropna()) == [(True,)]
    assert collect_sorted_rows(discovery.field_census(spark, json_dir)) == [
        ("a.b.c.d.e", "boolean", 1),
        ("mixed", "integer", 50),
        ("mixed.inner", "string", 1),
        ("n", "float", 51),
        ("whole", "integer", 51),
    ]


def test_inferred_load_preserves_numeric_literals_and_resolves_case_collisions(
    spark, warehouse, tmp_path
):
    record_json = f'{{"far": 1e999,\n"long": {"7" * 40}, "fine": 0.{"3" * 30}, "note": "a", "Note": {{"x": 1, "X": 2}}}}'
    pages = [make_response_row(f' [ {{"total": [1]}} , [ {record_json} , 5 ] ]')]
    fields_df = json_load_inferred(
        spark, write_input_tables(tmp_path, pages=pages), warehouse.location
    )
    expected_types = {
        "far": "float",
        "long": "integer",
        "fine": "float",
        "note": "string",
    }
    assert dict(collect_sorted_rows(fields_df, "field", "kind")) == {
        **expected_types,
        "Note.x": "integer",
        "Note.X": "integer",
    }
    warehouse.attach()
    assert collect_sorted_rows(
        spark.sql("SELECT Note.X, Note.x_2, note_2 FROM records")
    ) == [(2, 1, "a")]

    discovery.export_records(create_pages_df(spark, pages), str(tmp_path / "json"))
    assert collect_sorted_rows(spark.read.text(str(tmp_path / "json"))) == [
        (record_json.replace("\n", " "),)
    ]
