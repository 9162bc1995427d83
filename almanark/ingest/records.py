"""Extract, parse and fingerprint records from accepted pages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    parse_json,
    posexplode,
    regexp_replace,
    struct,
    transform,
    try_variant_get,
    when,
)

from almanark.functions.fingerprint import canonical_texts, fingerprint
from almanark.functions.json_values import (
    allow_duplicate_keys,
    parse_finite_number,
    json_text,
)
from almanark.ingest.bodies import explode_bodies
from almanark.schemas import PAGE_KEY

RECORD_COLUMNS = (
    "indicator",
    "country",
    "countryiso3code",
    "date",
    "value",
    "obs_status",
)

# Schema of the fields stored as log columns. The value is read as a string because some values arrive quoted.
_RECORD = (
    "struct<indicator: struct<id: string, value: string>, country: struct<value: string>, "
    "countryiso3code: string, date: variant, value: string, obs_status: string>"
)


def typed_records(accepted_pages: DataFrame) -> DataFrame:
    """Return one row per record with its page key, 1-based ``position`` and fields in the log's nested schema."""
    allow_duplicate_keys(accepted_pages.sparkSession)
    records = try_variant_get(parse_json("body"), "$[1]", f"array<{_RECORD}>")
    exploded = accepted_pages.select(
        *PAGE_KEY, posexplode(records).alias("index", "record")
    )
    return exploded.select(
        *PAGE_KEY, (col("index") + 1).alias("position"), *_log_fields(col("record"))
    )


def fingerprinted_records(accepted_pages: DataFrame) -> DataFrame:
    """Return one row per record with ``row_hash``, ``run_at`` and its full canonical text as ``payload``.

    Field extraction is deferred because most records are duplicates and never need it.
    """
    payloads = explode_bodies(accepted_pages.select("run_at", "body"), canonical_texts)
    return payloads.select(
        fingerprint(col("payload")).alias("row_hash"), "run_at", "payload"
    )


def as_log_rows(records: DataFrame) -> DataFrame:
    """Convert fingerprinted records to the log schema, using the run's start time as ``inserted_at``."""
    # Wrapping the parse in a generator stops the optimizer from inlining it into each downstream field filter.
    parsed = records.withColumn(
        "record", explode(array(_parse_payload(col("payload"))))
    )
    return parsed.select(
        "row_hash",
        *_log_fields(col("record")),
        col("run_at").alias("inserted_at"),
        "payload",
    )


def flat_fields() -> list[Column]:
    """Return columns that flatten the record fields of log rows or typed records."""
    return [
        col("indicator.id").alias("indicator_id"),
        col("indicator.value").alias("indicator_name"),
        col("country.value").alias("country_name"),
        *map(col, ("countryiso3code", "date", "value", "obs_status")),
    ]


def flat_record(payload: Column) -> Column:
    """Parse a payload into a struct of the values that :func:`flat_fields` would select from its log row."""

    def flatten_record(record: Column) -> Column:
        indicator, country, *scalar_fields = _log_fields(record)
        return struct(
            indicator["id"], indicator["value"], country["value"], *scalar_fields
        )

    # Bind the parsed record to a lambda variable so the payload is parsed once rather than once per field.
    return transform(array(_parse_payload(payload)), flatten_record)[0]


def _parse_payload(payload: Column) -> Column:
    # The canonical text serialises numbers that overflow a double as Infinity, which is not valid JSON.
    repaired = regexp_replace(
        payload, r'\G((?:[^"I]++|"(?:[^"\\]++|\\.)*+")*+)Infinity', r"$1\1e999"
    )
    text = when(payload.contains("Infinity"), repaired).otherwise(payload)
    return try_variant_get(parse_json(text), "$", _RECORD)


def _log_fields(record: Column) -> list[Column]:
    return [
        *(
            record[name].alias(name)
            for name in ("indicator", "country", "countryiso3code")
        ),
        json_text(record["date"]).alias("date"),
        parse_finite_number(record["value"]).alias("value"),
        record["obs_status"].alias("obs_status"),
    ]
