"""Schema discovery: profile the fields the service actually sends, including unexpected ones."""

import json
import re
from collections.abc import Collection, Iterator
from itertools import chain, count

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    bool_and,
    coalesce,
    col,
    first,
    inline,
    schema_of_variant,
    struct,
    try_parse_json,
    when,
)
from pyspark.sql.types import ArrayType, DataType, StructType

from almanark.functions.json_values import allow_duplicate_keys
from almanark.ingest.bodies import explode_bodies
from almanark.session import rebind_to_session, register_module_by_value, clone_session
from almanark.sources.table import Table

register_module_by_value(__name__)

_JSON_TYPE_NAMES = {
    bool: "boolean",
    int: "integer",
    float: "float",
    str: "string",
    list: "array",
}
_LEAF_TYPE = pa.struct(
    {"path": pa.list_(pa.string()), "kind": pa.string(), "huge": pa.bool_()}
)
_SEPARATOR_PATTERN = re.compile(r"[\s,]*")


def export_records(accepted: DataFrame, location: str) -> None:
    """Write the pages' records as JSON Lines, keeping the original text to preserve numeric precision."""
    explode_bodies(accepted.select("body"), _record_lines).write.text(location)


def load_with_detected_schema(
    spark: SparkSession, location: str, table: Table
) -> DataFrame:
    """Load JSON Lines into a nested table, inferring the schema from every line so rare fields are not lost.

    Keys that differ only in case get a numeric suffix, so case-insensitive sessions can read the table.
    """
    records = clone_session(spark, {"spark.sql.caseSensitive": "true"}).read.json(
        location, samplingRatio=1.0
    )
    if records.columns:
        renamed = struct("*").cast(_deduplicate_field_names(records.schema))
        records = table.replace(
            records.select(renamed.alias("record")).select("record.*")
        )
    return rebind_to_session(spark, records)


def field_census(spark: SparkSession, location: str) -> DataFrame:
    """Return each populated ``field`` in the JSON Lines as a dotted path, with its ``kind`` and ``n_values``."""
    fields = profile_leaf_fields(spark.read.text(location)).groupBy(
        array_join("path", ".").alias("field")
    )
    return fields.agg(
        narrowest_common_type().alias("kind"), F.sum("n_values").alias("n_values")
    )


def profile_leaf_fields(records: DataFrame) -> DataFrame:
    """Profile the non-null leaves in a column of JSON records: key ``path``, type (``kind``) and ``n_values``.

    ``huge`` flags integers that overflow 64 bits. The JSON is parsed directly, because schema inference hides
    the members of a field that is an object in some records and a scalar in others. Records share few schemas,
    so Python parses only one sample of each, plus records with numbers too long to classify from the schema.
    """

    @arrow_udf("array<struct<path: array<string>, kind: string, huge: boolean>>")
    def extract_leaves(samples: pa.Array) -> pa.Array:
        return pa.array(
            [list(_iter_leaves(json.loads(text.as_py()), [])) for text in samples],
            pa.list_(_LEAF_TYPE),
        )

    allow_duplicate_keys(records.sparkSession)
    text = col("text")
    schema_key = when(text.rlike("(?<![0-9.])[0-9]{19}"), text).otherwise(
        schema_of_variant(try_parse_json(text))
    )
    by_schema = records.toDF("text").dropna().groupBy(coalesce(schema_key, text))
    samples = by_schema.agg(
        first(text).alias("specimen"), F.count("*").alias("n_values")
    )
    return samples.select(inline(extract_leaves("specimen")), "n_values")


def narrowest_common_type() -> Column:
    """Return an aggregate expression for the narrowest type that fits every ``kind`` in a group."""
    return (
        when(F.min("kind") == F.max("kind"), F.min("kind"))
        .when(bool_and(col("kind").isin("integer", "float")), "float")
        .otherwise("string")
    )


def make_unique_name(name: str, existing_names: Collection[str]) -> str:
    """Return the name, adding the first available numeric suffix if it collides case-insensitively."""
    used = {other.lower() for other in existing_names}
    return next(
        alias
        for alias in chain([name], (f"{name}_{n}" for n in count(2)))
        if alias.lower() not in used
    )


def _record_lines(body: str) -> Iterator[str]:
    """Yield the original text of each JSON object in a valid body's records array, as a single line."""
    raw_decode = json.JSONDecoder().raw_decode
    _, pos = raw_decode(body, body.index("{"))
    pos = body.index("[", pos) + 1
    while body[start := _SEPARATOR_PATTERN.match(body, pos).end()] != "]":
        record, pos = raw_decode(body, start)
        if isinstance(record, dict):
            yield body[start:pos].replace("\n", " ").replace("\r", " ")


def _iter_leaves(value: object, path: list[str]) -> Iterator[tuple]:
    if isinstance(value, dict):
        for key, child in value.items():
            yield from _iter_leaves(child, [*path, key])
    elif path and value is not None:
        yield path, _JSON_TYPE_NAMES[type(value)], isinstance(value, int) and not -(
            2**63
        ) <= value < 2**63


def _deduplicate_field_names(data_type: DataType) -> DataType:
    if isinstance(data_type, ArrayType):
        return ArrayType(_deduplicate_field_names(data_type.elementType))
    if not isinstance(data_type, StructType):
        return data_type
    renamed = StructType()
    for field in data_type:
        renamed.add(
            make_unique_name(field.name, renamed.names),
            _deduplicate_field_names(field.dataType),
        )
    return renamed
