"""Tests for raw log schema evolution, which adds typed columns for new API fields."""

from almanark.ingest.loader import ingest_pages
from almanark.models.staging import long_panel
from almanark.plans.compaction import compact_log
from almanark.queries.ingestion import log_schema_evolution
from tests.builders import (
    write_input_tables,
    logged,
    month,
    page,
    create_pages_df,
    record,
)
from tests.comparing import collect_sorted_rows


def test_schema_evolution_adds_typed_columns_and_is_idempotent(
    spark, warehouse, tmp_path
):
    first = record(
        1,
        note="plain",
        Note=7,
        sample={"wave": 3, "final": False},
        payload="own",
        tags=[1, "a"],
    )
    second = record(
        2,
        note={"by": "é"},
        sample={"wave": 2.5, "final": 1200.0},
        huge=10**30,
        **{"odd key": None}
    )
    second["country"]["id"] = "AA"
    data_dir = write_input_tables(
        tmp_path, [logged(record(9))], [page([first, first]), page([second], run=21)]
    )
    expected = [
        (month(20), "Note", "integer", 2, 7.0, None),
        (month(20), "note", "string", 2, None, "plain"),
        (month(20), "payload", "string", 2, None, "own"),
        (month(20), "sample.final", "string", 2, None, "false"),
        (month(20), "sample.wave", "float", 2, 3.0, None),
        (month(20), "tags", "array", 2, None, None),
        (month(21), "country.id", "string", 1, None, "AA"),
        (month(21), "huge", "integer", 1, 1e30, None),
        (month(21), "note.by", "string", 1, None, "é"),
        (month(21), "sample.final", "string", 1, None, "1200.0"),
        (month(21), "sample.wave", "float", 1, 2.5, None),
    ]
    for _ in range(2):
        result_df = log_schema_evolution(spark, data_dir, warehouse.location)
        assert (
            collect_sorted_rows(
                result_df,
                "inserted_at",
                "field",
                "kind",
                "n_rows",
                "number_value",
                "text_value",
            )
            == expected
        )
        assert warehouse.raw_log().version() == 2

    log_df = warehouse.raw_log().read()
    assert collect_sorted_rows(
        log_df.select("value", "sample.wave", "country.id").distinct()
    ) == [
        (1, 3.0, None),
        (2, 2.5, "AA"),
        (9, None, None),
    ]
    assert collect_sorted_rows(long_panel(log_df), "pays_nom", "valeur") == [
        ("Aland", 2)
    ]


def test_schema_evolution_backfills_rows_and_widens_types_without_data_loss(
    spark, warehouse
):
    def ingest_and_read(log, value, **fields):
        ingest_pages(
            create_pages_df(spark, [page([record(value, **fields)], run=value)]), log
        )
        return log.read()

    assert "size" not in ingest_and_read(warehouse.raw_log(), 1, size=2**60 + 1).columns
    assert (
        dict(ingest_and_read(warehouse.raw_log(grow=True), 2).dtypes)["size"]
        == "bigint"
    )
    assert (
        dict(ingest_and_read(warehouse.raw_log(), 3, size=0.5).dtypes)["size"]
        == "double"
    )
    ingest_and_read(warehouse.raw_log(), 4, size="large")
    compact_log(warehouse.raw_log())
    sizes = collect_sorted_rows(warehouse.raw_log().read(), "value", "size")
    assert sizes == [(1, str(2**60 + 1)), (2, None), (3, "0.5"), (4, "large")]
