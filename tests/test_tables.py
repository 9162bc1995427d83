"""Tests for table storage, scratch space and the lookup CSV."""

from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col

from almanark.operators.joins import build_key_filter
from almanark.session import settings
from almanark.sources import scratch
from almanark.sources.folder import ManagedFolder
from almanark.sources.inputs import table_location
from almanark.sources.keyed import DELETED_COLUMN, KeyedTable
from almanark.sources.literals import create_literal_df
from almanark.sources.seed import default_lookup, read_lookup_csv
from almanark.sources.table import ConcurrentWriteError, Table
from tests.comparing import collect_sorted_rows


def numbers(spark, *values):
    return create_literal_df(spark, [(value,) for value in values], "n int")


def test_missing_table_reads_as_empty_only_with_explicit_schema(spark, tmp_path):
    assert collect_sorted_rows(Table(spark, tmp_path / "t", "n int").read()) == []
    with pytest.raises(FileNotFoundError):
        Table(spark, tmp_path / "t").read()
    assert not (tmp_path / "t").exists()


def test_append_adds_rows_and_replace_overwrites(spark, tmp_path):
    table = Table(spark, tmp_path)
    table.append(numbers(spark, 1))
    table.append(numbers(spark, 1, 2))
    snapshot_df = table.read()
    assert collect_sorted_rows(table.written_since(1)) == [(1,), (2,)]

    table.replace(numbers(spark, 9))
    assert collect_sorted_rows(table.read()) == [(9,)]
    assert collect_sorted_rows(snapshot_df) == [(1,), (1,), (2,)]
    assert len(table.unused_folders()) == 2


@pytest.mark.parametrize("write", [Table.append, Table.replace])
def test_failed_write_leaves_table_unchanged(spark, tmp_path, write):
    table = Table(spark, tmp_path)
    table.append(spark.range(2))
    with pytest.raises(PySparkException):
        write(table, spark.range(100).filter(assert_true(col("id") < 99).isNull()))
    assert collect_sorted_rows(table.read()) == [(0,), (1,)]


def test_conflicting_write_fails_without_committing_rows(spark, tmp_path, monkeypatch):
    slow_writer = Table(spark, tmp_path)
    fast_writer = Table(spark, tmp_path)

    def commit_after_concurrent_append(name):
        fast_writer.append(numbers(spark, 1))
        Table._commit(slow_writer, name)

    monkeypatch.setattr(slow_writer, "_commit", commit_after_concurrent_append)
    with pytest.raises(ConcurrentWriteError):
        slow_writer.append(numbers(spark, 2))
    with pytest.raises(ConcurrentWriteError):
        fast_writer.replace(numbers(spark, 3), after=0)
    assert collect_sorted_rows(fast_writer.read()) == [(1,)]


def test_key_lookup_prunes_scan_and_small_merges_keep_base_snapshot(spark, tmp_path):
    table = KeyedTable(spark, tmp_path, ["key"], max_pending=3)
    table.replace(
        spark.range(200_000, numPartitions=1).selectExpr(
            "md5(string(id)) AS key", "id AS n"
        )
    )
    snapshot = table.base()
    for n in range(4):
        change_df = spark.range(n, n + 1).selectExpr(
            "md5(string(id)) AS key", "-id AS n", f"id = 1 AS {DELETED_COLUMN}"
        )
        table.merge(change_df)
    assert table.base() == snapshot and len(table.folders()) == 3

    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        matched_df = table.matching(
            spark.range(1, 3).selectExpr("md5(string(id)) AS key")
        )
        assert [row.n for row in matched_df.collect()] == [-2]
    leaves = matched_df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = [
        leaf
        for leaf in map(leaves.apply, range(leaves.size()))
        if leaf.nodeName().startswith("Scan")
    ]
    assert (
        0
        < sum(scan.metrics().apply("numOutputRows").value() for scan in scans)
        < 50_000
    )


def test_adopted_source_files_are_not_modified(spark, tmp_path):
    numbers(spark, 1).write.parquet(str(tmp_path / "source"))
    source_files = sorted((tmp_path / "source").iterdir())
    table = Table(spark, tmp_path / "copy")
    table.adopt(str(tmp_path / "source"))
    table.append(numbers(spark, 2))
    assert collect_sorted_rows(Table(spark, tmp_path / "copy").read()) == [(1,), (2,)]

    table.replace(numbers(spark, 3))
    assert sorted((tmp_path / "source").iterdir()) == source_files
    assert all("copy" in folder for folder in table.unused_folders())


def test_raw_log_bootstrap_is_idempotent_and_rejects_different_history(
    warehouse, awkward_data, empty_data
):
    history_location = table_location(awkward_data, "raw_data")
    assert (
        warehouse.raw_log(history_location).version()
        == warehouse.raw_log(history_location).version()
        == 1
    )
    with pytest.raises(ValueError, match="did not start from"):
        warehouse.raw_log(table_location(empty_data, "raw_data"))


def test_read_rejects_non_empty_directory_that_is_not_a_table(spark, tmp_path):
    numbers(spark, 1).write.parquet(str(tmp_path / "plain"))
    with pytest.raises(ValueError, match="neither a table nor empty"):
        Table(spark, tmp_path / "plain", "n int").read()


@pytest.mark.parametrize("max_pending", [2, 64])
def test_merge_upserts_and_deletes_with_null_safe_keys(spark, tmp_path, max_pending):
    table = KeyedTable(spark, tmp_path, ["key"], max_pending=max_pending)
    steps = [
        ([("a", 1, False), (None, 1, False), ("gone", 1, True)], [(None, 1), ("a", 1)]),
        ([(None, 2, False), ("b", 2, False)], [(None, 2), ("a", 1), ("b", 2)]),
        ([("a", None, True), ("b", None, True)], [(None, 2)]),
        ([("a", 0, False), (None, None, True)], [("a", 0)]),
    ]
    for changes, expected in steps:
        table.merge(
            create_literal_df(
                spark, changes, f"key string, n int, {DELETED_COLUMN} boolean"
            )
        )
        assert collect_sorted_rows(table.read()) == expected
        null_key_df = create_literal_df(spark, [(None,)], "key string")
        assert collect_sorted_rows(table.matching(null_key_df)) == [
            row for row in expected if row[0] is None
        ]
    assert len(table.folders()) <= max_pending


@pytest.mark.parametrize("max_pending", [1, 64])
def test_merge_with_version_order_ignores_stale_rows(spark, tmp_path, max_pending):
    table = KeyedTable(
        spark, tmp_path, ["key"], version_order=["n"], max_pending=max_pending
    )
    table.merge(
        create_literal_df(spark, [("a", 5), ("b", 5), (None, 5)], "key string, n int")
    )
    merged_df = table.merge(
        create_literal_df(spark, [("a", 4), (None, 6)], "key string, n int")
    )
    assert collect_sorted_rows(merged_df) == [(None, 6), ("a", 5)]
    assert collect_sorted_rows(table.read()) == [(None, 6), ("a", 5), ("b", 5)]


@pytest.mark.parametrize(
    ("max_listed", "passing"), [(1_024, range(300, 700, 2)), (10, range(300, 699))]
)
def test_key_filter_prunes_rows_with_hundreds_of_keys(spark, max_listed, passing):
    source_df = create_literal_df(
        spark, [(key,) for key in (None, *range(1_000))], "key int"
    )
    keys_df = create_literal_df(
        spark, [(key,) for key in (None, *range(300, 700, 2))], "key int"
    )
    filtered_df = source_df.filter(build_key_filter(keys_df, "key", max_listed))
    assert {key for (key,) in filtered_df.collect()} == {None, *passing}


def test_scratch_scope_uses_checkpoint_dir_and_deletes_only_its_own_files(spark):
    checkpoint_dir = (
        spark.conf.get(scratch.CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    outer_df = scratch.materialize(numbers(spark, 1))
    with scratch.scratch_scope(spark):
        scoped_file = Path(
            urlparse(scratch.materialize(numbers(spark, 2)).inputFiles()[0]).path
        )
        assert scoped_file.exists() and scoped_file.is_relative_to(
            urlparse(checkpoint_dir).path
        )
    assert not scoped_file.exists()
    assert collect_sorted_rows(outer_df) == [(1,)]


def test_scratch_location_requires_checkpoint_dir_on_cluster():
    mock_spark = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_SETTING):
        scratch.scratch_location(mock_spark, "rows")


def test_managed_folder_rejects_existing_directory(spark, tmp_path):
    with pytest.raises(FileExistsError):
        ManagedFolder(spark, str(tmp_path))


def test_lookup_csv_handles_bom_crlf_and_quoted_fields(spark, tmp_path):
    csv_path = tmp_path / "lookup.csv"
    csv_path.write_bytes(
        'indicator_code,categorie\r\nA,santé\r\nB,"x, ""y"""\r\nC,\r\n'.encode(
            "utf-8-sig"
        )
    )
    assert collect_sorted_rows(read_lookup_csv(spark, str(csv_path))) == [
        ("A", "santé"),
        ("B", 'x, "y"'),
        ("C", None),
    ]


def test_lookup_csv_rejects_swapped_columns(spark, tmp_path):
    csv_path = tmp_path / "lookup.csv"
    csv_path.write_text("categorie,indicator_code\nsante,A\n")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_lookup_csv(spark, str(csv_path)).collect()


def test_default_lookup_has_unique_codes(spark):
    codes = collect_sorted_rows(default_lookup(spark), "indicator_code")
    assert len(codes) == len(set(codes)) == 13
