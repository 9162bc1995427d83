"""Tests for reading a published warehouse from a Spark session that does not use the library."""

import pytest

from almanark.models.staging import long_panel
from almanark.models.wide import wide_panel
from almanark.plans import catalog
from almanark.plans.restart_drill import SimulatedCrashError, CrashDuringWriteTable
from almanark.queries.warehouse import data_dictionary
from almanark.sources.inputs import table_location
from tests.builders import write_input_tables, logged, create_raw_df, record
from tests.comparing import collect_sorted_rows


def test_views_match_models_and_reflect_only_committed_appends(
    spark, warehouse, awkward_data
):
    raw_log = warehouse.raw_log(table_location(awkward_data, "raw_data"))
    catalog.publish(warehouse, "following", ["stg_indicateurs", "int_indicateurs"])
    raw_log.append(create_raw_df(spark, [logged(record(1, "KEPT"), 30)]))
    with pytest.raises(SimulatedCrashError):
        uncommitted_df = create_raw_df(
            spark, [logged(record(value, "LOST"), 31) for value in range(20)]
        )
        CrashDuringWriteTable(spark, raw_log.location, raw_log.schema).append(
            uncommitted_df
        )

    reader_session = spark.newSession()
    panel_df = long_panel(raw_log.read())
    assert reader_session.table("following.raw_data").count() == raw_log.read().count()
    for name, model_df in (
        ("stg_indicateurs", panel_df),
        ("int_indicateurs", wide_panel(panel_df)),
    ):
        view_df = reader_session.table(f"following.{name}")
        assert (view_df.dtypes, collect_sorted_rows(view_df)) == (
            model_df.dtypes,
            collect_sorted_rows(model_df),
        )


def test_rebuild_replaces_rows_and_preserves_descriptions(
    spark, warehouse, empty_data, tmp_path
):
    initial = data_dictionary(
        spark, empty_data, warehouse.location, "described"
    ).toArrow()
    assert collect_sorted_rows(initial, "n_rows", "n_null") == [(0, 0)] * 55
    assert all(
        text.strip()
        for row in collect_sorted_rows(
            initial, "model_description", "column_description"
        )
        for text in row
    )

    input_dir = write_input_tables(
        tmp_path, [logged(record(1)), logged(record(2, code=None))]
    )
    rebuilt = data_dictionary(
        spark, input_dir, warehouse.location, "described"
    ).toArrow()
    assert collect_sorted_rows(
        rebuilt.drop(["n_rows", "n_null"])
    ) == collect_sorted_rows(initial.drop(["n_rows", "n_null"]))
    entries = collect_sorted_rows(
        rebuilt.drop(["model_description", "column_description"])
    )
    assert (
        "fact_valeurs",
        "indicateur_id",
        3,
        "string",
        "not_null,relationships,unique_combination",
        2,
        1,
    ) in entries
    assert ("int_indicateurs", "PIB_par_habitant", 5, "double", "", 1, 0) in entries
    assert ("dim_annee", "annee", 2, "bigint", "not_null,unique", 1, 0) in entries


def test_publish_does_not_replace_managed_table(spark, warehouse):
    spark.sql("CREATE NAMESPACE occupied")
    spark.range(3).write.saveAsTable("occupied.raw_data")
    warehouse.raw_log().append(create_raw_df(spark, [logged(record(1))]))
    with pytest.raises(ValueError, match="not an external table"):
        catalog.publish(warehouse, "occupied", [])
    assert spark.table("occupied.raw_data").count() == 3
