"""Builders for small test input tables. All places, names and values are synthetic."""

import hashlib
import json
from datetime import UTC, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

INCOME_CODE = "NY.GDP.PCAP.CD"

_TEXT = pa.string()
_TIME = pa.timestamp("us", "UTC")

RAW_SCHEMA = pa.schema(
    {
        "row_hash": _TEXT,
        "indicator": pa.struct({"id": _TEXT, "value": _TEXT}),
        "country": pa.struct({"value": _TEXT}),
        "countryiso3code": _TEXT,
        "date": _TEXT,
        "value": pa.float64(),
        "obs_status": _TEXT,
        "inserted_at": _TIME,
    }
)
PAGES = pa.schema(
    {
        "code": _TEXT,
        "page": pa.int32(),
        "status": pa.int32(),
        "body": _TEXT,
        "run_at": _TIME,
        "fetched_at": _TIME,
    }
)
LOOKUP_SCHEMA = pa.schema({"indicator_code": _TEXT, "categorie": _TEXT})
REGISTER_SCHEMA = pa.schema(
    dict.fromkeys(
        [
            "countryiso3code",
            "country_name",
            "region",
            "income_level",
            "parent_code",
            "replaced_by",
        ],
        _TEXT,
    )
)


def month(offset):
    """Return midnight UTC on the first day of the month ``offset`` months after January 2025."""
    return datetime(2025 + offset // 12, offset % 12 + 1, 1, tzinfo=UTC)


def record(
    value, country_code="AAA", year=2020, code=INCOME_CODE, name="Aland", **other_fields
):
    """Build a record in the API response format."""
    return {
        "indicator": {"id": code, "value": f"Name of {code}"},
        "country": {"value": name},
        "countryiso3code": country_code,
        "date": None if year is None else str(year),
        "value": (
            int(value) if isinstance(value, float) and value.is_integer() else value
        ),
        "obs_status": "",
        **other_fields,
    }


def compute_record_hash(sent):
    return hashlib.sha256(json.dumps(sent, sort_keys=True).encode()).hexdigest()


def logged(sent, load=0):
    """Build the raw log row for an API record loaded at month offset ``load``."""
    value = None if sent["value"] is None else float(sent["value"])
    return {
        **sent,
        "value": value,
        "row_hash": compute_record_hash(sent),
        "inserted_at": month(load),
    }


def make_response_row(body, page_number=1, code=INCOME_CODE, run=20, status=200):
    """Build a landed page row with an arbitrary response body."""
    fetched_at = month(run) + timedelta(minutes=5 * (page_number % 100))
    return dict(
        zip(PAGES.names, (code, page_number, status, body, month(run), fetched_at))
    )


def page(records, page_number=1, pages=1, total=None, **kwargs):
    """Build a landed page row with a well-formed response body."""
    return make_response_row(
        json.dumps([{"page": page_number, "pages": pages, "total": total}, records]),
        page_number,
        **kwargs,
    )


def table(rows, schema):
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(row_dicts, schema)


def create_raw_df(spark, rows):
    return spark.createDataFrame(table(rows, RAW_SCHEMA))


def create_pages_df(spark, rows):
    return spark.createDataFrame(table(rows, PAGES))


def create_lookup_df(spark, rows):
    return spark.createDataFrame(table(rows, LOOKUP_SCHEMA))


def write_input_tables(folder, raw=(), pages=(), lookup=(), register=()):
    """Write the four input tables as Parquet and return the folder path."""
    pq.write_table(table(raw, RAW_SCHEMA), folder / "raw_data.parquet")
    pq.write_table(table(pages, PAGES), folder / "api_pages.parquet")
    pq.write_table(
        table(lookup, LOOKUP_SCHEMA), folder / "categories_indicateurs.parquet"
    )
    pq.write_table(
        table(register, REGISTER_SCHEMA), folder / "country_register.parquet"
    )
    return str(folder)
