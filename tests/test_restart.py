"""Tests for ingestion retries: log scans, and correctness when the log changes between attempts."""

from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast

from almanark.ingest.loader import ingest_pages
from almanark.plans.restart_drill import (
    SimulatedCrashError,
    CrashDuringWriteTable,
    ingest_with_interruptions,
)
from almanark.sources.raw_log import open_raw_log
from tests.builders import logged, month, page, create_pages_df, create_raw_df, record
from tests.comparing import collect_sorted_rows


def log_rows(spark, *values):
    return create_raw_df(spark, [logged(record(value)) for value in values])


def test_retries_scan_existing_log_once_and_preserve_nulls_and_duplicates(
    spark, warehouse, reads
):
    log = warehouse.raw_log()
    log.append(log_rows(spark, 1, 1))
    [existing_dir] = log.folders()
    first_page = page([record(1), record(2), record(2), record(None, None, None)])
    pages_df = create_pages_df(
        spark,
        [
            first_page,
            first_page,
            page([record(2), record(3)] * 50, run=21),
            page([], run=22),
        ],
    )

    result = ingest_with_interruptions(pages_df, log)
    assert sum(existing_dir in files for files in reads) == 1
    assert (result.n_fetched, result.n_appended) == (104, 0)
    assert collect_sorted_rows(log.read().groupBy("inserted_at").count()) == [
        (month(0), 2),
        (month(20), 3),
        (month(21), 50),
    ]


def test_small_batch_is_broadcast_to_prefilter_large_log(spark, warehouse, monkeypatch):
    log = warehouse.raw_log()
    broadcast_spy = Mock(wraps=broadcast)
    log.append(log_rows(spark, *range(500)))
    monkeypatch.setattr(F, "broadcast", broadcast_spy)
    assert (
        ingest_pages(
            create_pages_df(spark, [page([record(1), record(-1)])]), log
        ).n_appended
        == 1
    )
    broadcast_spy.assert_called_once()


@pytest.mark.parametrize("change", ["append", "rewrite", "another log"])
def test_retry_does_not_lose_or_duplicate_records_after_log_changes(
    spark, warehouse, tmp_path, change
):
    log = warehouse.raw_log()
    work_dir = str(tmp_path / "work")
    log.append(log_rows(spark, 1))
    pages_df = create_pages_df(spark, [page([record(value) for value in (1, 2, 3, 3)])])
    with pytest.raises(SimulatedCrashError):
        ingest_pages(
            pages_df,
            CrashDuringWriteTable(spark, log.location, log.schema),
            work_dir=work_dir,
        )

    if change == "another log":
        log = open_raw_log(spark, str(tmp_path / "other"))
    write = log.replace if change == "rewrite" else log.append
    write(log_rows(spark, 2))
    ingest_pages(pages_df, log, work_dir=work_dir)
    assert collect_sorted_rows(log.read(), "value") == [(1,), (2,), (3,), (3,)]
