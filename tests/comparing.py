"""Helpers for comparing Spark results with DuckDB results and expected rows."""

import math
from functools import cache

import duckdb
import pyarrow as pa

_INPUT_TABLES = ("raw_data", "api_pages", "categories_indicateurs", "country_register")


@cache
def _connect_database(data_dir):
    connection = duckdb.connect()
    for name in _INPUT_TABLES:
        connection.sql(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    return connection


def run_sql(sql, data_dir):
    """Run a DuckDB query against the tables in ``data_dir`` and return an Arrow table."""
    return _connect_database(data_dir).sql(sql).to_arrow_table()


def collect_sorted_rows(result, *columns):
    """Collect the rows of a DataFrame or Arrow table as sorted tuples, nulls first."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    column_values = (table[name].to_pylist() for name in columns or table.column_names)
    return sorted(
        zip(*column_values),
        key=lambda row: [(value is not None, value) for value in row],
    )


def assert_table_equal(actual_df, expected):
    """Assert that a DataFrame matches an Arrow table's schema and rows, ignoring row order and float rounding."""
    actual = actual_df.toArrow()
    assert _get_column_types(actual) == _get_column_types(expected)
    # Sort by non-float columns first so rounding differences don't misalign the rows.
    columns = sorted(
        actual.column_names, key=lambda name: pa.types.is_floating(actual[name].type)
    )
    for got, wanted in zip(
        collect_sorted_rows(actual, *columns), collect_sorted_rows(expected, *columns)
    ):
        assert all(map(_values_match, got, wanted)), f"{columns}: {got} is not {wanted}"
    assert actual.num_rows == expected.num_rows


def _get_column_types(table):
    return [
        (
            field.name,
            "instant" if pa.types.is_timestamp(field.type) else str(field.type),
        )
        for field in table.schema
    ]


def _values_match(got, wanted):
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
