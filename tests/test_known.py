"""Tests that the fingerprint index finds the same matches as a full log scan while reading few extra rows."""

from almanark.ingest.known import FingerprintIndex
from almanark.ingest.records import as_log_rows, fingerprinted_records
from tests.builders import (
    compute_record_hash,
    logged,
    page,
    create_pages_df,
    create_raw_df,
    record,
)
from tests.comparing import collect_sorted_rows


def fetched(spark, *records):
    return fingerprinted_records(create_pages_df(spark, [page(list(records))]))


def compute_sorted_hashes(*records):
    return sorted((compute_record_hash(source_record),) for source_record in records)


def test_lookup_reads_only_matching_bucket_and_unverified_rows(
    spark, warehouse, tmp_path
):
    valid_records = [
        record(1, year=year, code=f"CODE.{n}")
        for n in range(40)
        for year in range(2000, 2025)
    ]
    # Simulate a row whose indicator was modified after its fingerprint was computed.
    modified_record = record(2, code="CODE.7")
    raw_log = warehouse.raw_log()
    raw_log.append(
        create_raw_df(
            spark,
            [
                *map(logged, valid_records),
                {**logged(modified_record), "indicator": None},
            ],
        )
    )
    index = FingerprintIndex(raw_log, str(tmp_path / "index"))
    index.catch_up()

    candidates_df = index.near(fetched(spark, modified_record))
    assert collect_sorted_rows(candidates_df) == compute_sorted_hashes(
        record(1, code="CODE.7"), modified_record
    )
    assert (
        "PushedFilters: [In(shelf"
        in candidates_df._jdf.queryExecution().executedPlan().toString()
    )


def test_index_stays_in_sync_after_appends_compaction_and_log_overwrite(
    spark, warehouse, tmp_path
):
    raw_log, (first_record, second_record) = warehouse.raw_log(), (
        record(1),
        record("2.5", name="Éland", note="new field"),
    )
    index = FingerprintIndex(raw_log, str(tmp_path / "index"))
    lookup_df = fetched(spark, first_record)
    assert index.catch_up() == 0 and collect_sorted_rows(index.near(lookup_df)) == []

    for source_record in (first_record, second_record):
        raw_log.append(as_log_rows(fetched(spark, source_record)))
        index.catch_up()
    index.consolidate(max_pending=1)
    compacted_version = index.version()
    assert (index.catch_up(), index.version()) == (2, compacted_version)
    assert collect_sorted_rows(index.near(lookup_df)) == compute_sorted_hashes(
        first_record, second_record
    )

    raw_log.replace(raw_log.read().filter("value > 1"))
    assert index.catch_up() == 3 and collect_sorted_rows(
        index.near(lookup_df)
    ) == compute_sorted_hashes(second_record)
