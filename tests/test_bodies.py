"""Tests that record extraction from response bodies is lossless and uses bounded worker memory."""

import json
import weakref

import pytest

from almanark.functions import fingerprint
from almanark.functions.fingerprint import canonical_texts
from almanark.ingest import records
from almanark.queries import ingestion, streams, warehouse
from almanark.session import settings
from tests.builders import (
    write_input_tables,
    compute_record_hash,
    logged,
    month,
    page,
    create_pages_df,
    record,
    make_response_row,
)
from tests.comparing import collect_sorted_rows

LARGE_BODY_SIZE = 3_000_000
NEW = record(2, year=2021, wave=3)


@pytest.fixture(scope="module")
def bulky_data(spark, tmp_path_factory):
    """Write 6 MB of pages per core that repeat an existing record with a synthetic note, plus one new record."""
    existing_record = record(1, note="a" * 100_000)
    n_pages = 60 * spark.sparkContext.defaultParallelism
    pages = [
        page([existing_record], page_number, n_pages)
        for page_number in range(1, n_pages)
    ] + [page([NEW], n_pages, n_pages)]
    return write_input_tables(
        tmp_path_factory.mktemp("bulky"), [logged(existing_record)], pages
    )


@pytest.fixture
def most_text_held(monkeypatch, tmp_path):
    """Return a callable that reports the peak number of canonical text characters in memory in any one task."""
    samples_path = tmp_path / "readings"
    text_refs = []

    class TrackedText(str):
        pass

    def canonical_texts_spy(body):
        texts = list(map(TrackedText, canonical_texts(body)))
        text_refs.extend(map(weakref.ref, texts))
        with samples_path.open("a") as file:
            file.write(f"{sum(len(ref() or '') for ref in text_refs)}\n")
        return texts

    for module in (fingerprint, records):
        monkeypatch.setitem(vars(module), "canonical_texts", canonical_texts_spy)
    return lambda: max(map(int, samples_path.read_text().split()))


@pytest.mark.parametrize("rows_per_batch", ["3", "10000"])
def test_extraction_preserves_records_and_run_for_any_body_length(
    spark, rows_per_batch
):
    records_by_run = [
        [{"note": "a" * length + "é\U00010330" * 8}, length] for length in range(520)
    ]
    records_by_run += [[], [None, "1"], [record(value) for value in range(300)]]
    bodies = (
        json.dumps([{"total": None}, items], ensure_ascii=False)
        for items in records_by_run
    )
    pages_df = create_pages_df(
        spark, [make_response_row(body, run=run) for run, body in enumerate(bodies)]
    ).coalesce(1)
    expected = [
        (month(run), compute_record_hash(item))
        for run, items in enumerate(records_by_run)
        for item in items
    ]
    with settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": rows_per_batch}
    ):
        assert collect_sorted_rows(
            records.fingerprinted_records(pages_df), "run_at", "row_hash"
        ) == sorted(expected)


def test_full_refresh_uses_bounded_memory(spark, bulky_data, most_text_held):
    report_df = warehouse.full_refresh(spark, bulky_data)
    assert ("raw_data", "ok", 2) in collect_sorted_rows(
        report_df, "relation", "status", "row_count"
    )
    assert most_text_held() < LARGE_BODY_SIZE


def test_log_schema_evolution_uses_bounded_memory(spark, bulky_data, most_text_held):
    actual_df = ingestion.log_schema_evolution(spark, bulky_data)
    assert collect_sorted_rows(actual_df, "row_hash", "field", "number_value") == [
        (compute_record_hash(NEW), "wave", 3)
    ]
    assert most_text_held() < LARGE_BODY_SIZE


def test_stream_uses_bounded_memory_regardless_of_batch_size(
    spark, bulky_data, most_text_held
):
    appended_df = streams.stream_page_ingest(spark, bulky_data)
    assert collect_sorted_rows(appended_df, "row_hash", "value") == [
        (compute_record_hash(NEW), 2)
    ]
    assert most_text_held() < LARGE_BODY_SIZE
