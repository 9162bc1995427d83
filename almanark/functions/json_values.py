"""Strict JSON parsing with Spark's variant type."""

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    concat,
    lit,
    schema_of_variant,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from almanark.functions.arithmetic import finite_or_null

_DECIMAL_PATTERN = r"\A\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*\z"


def allow_duplicate_keys(spark: SparkSession) -> None:
    """Configure the session to accept duplicate object keys, as JSON allows. The last value is kept."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def parse_with_checksum(text: Column) -> Column:
    """Parse the text wrapped in the array ``[text, checksum]``, so its value is at ``$[0]``.

    Spark's parser stops after the first value and ignores trailing content. :func:`is_single_json_value`
    rules out trailing content by checking that the checksum directly follows that value.
    """
    return try_parse_json(concat(lit("["), text, lit(","), xxhash64(text), lit("]")))


def is_single_json_value(text: Column, parsed: Column) -> Column:
    """Check whether the text is exactly one JSON value, given ``parsed = parse_with_checksum(text)``."""
    return try_variant_get(parsed, "$[1]", "bigint").eqNullSafe(xxhash64(text))


def json_integer(document: Column, path: str) -> Column:
    """Extract the value at a path if it is a JSON integer literal: ``3``, but not ``3.0`` or ``"3"``."""
    variant_type = schema_of_variant(try_variant_get(document, path, "variant"))
    return when(variant_type == "BIGINT", try_variant_get(document, path, "bigint"))


def json_text(value: Column) -> Column:
    """Convert a variant to a string. Unlike a cast, this keeps ``2019.0`` distinct from the integer ``2019``."""
    text = value.try_cast("string")
    is_whole_decimal = (
        schema_of_variant(value).startswith("DECIMAL")
        & text.try_cast("bigint").isNotNull()
    )
    return when(is_whole_decimal, concat(text, lit(".0"))).otherwise(text)


def parse_finite_number(text: Column) -> Column:
    """Parse the text as a double, returning null unless it is a finite decimal number."""
    return when(text.rlike(_DECIMAL_PATTERN), finite_or_null(text.try_cast("double")))
