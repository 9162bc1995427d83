"""Validate landed pages. A valid page has status 200 and the body ``[{"total": ...}, [records]]``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_size, coalesce, col, lit, try_variant_get, when

from almanark.functions.json_values import (
    allow_duplicate_keys,
    is_single_json_value,
    json_integer,
    parse_with_checksum,
)
from almanark.schemas import PAGE_KEY

HTTP_OK = 200


def read_envelopes(pages: DataFrame) -> DataFrame:
    """Return each page's metadata: its ``verdict`` and, if valid, its ``pages``, ``total`` and ``n_records``.

    Bodies are parsed map-side and dropped, so only these narrow rows are shuffled downstream.
    """
    allow_duplicate_keys(pages.sparkSession)
    status = col("status")
    body = col("body")
    parsed = col("_sealed")
    verdict = (
        when(status.isNull(), "no_response")
        .when(status != HTTP_OK, "http_error")
        .when(~is_single_json_value(body, parsed), "not_json")
        .when(try_variant_get(parsed, "$[0][0].total", "variant").isNull(), "bad_shape")
        .when(col("n_records").isNull(), "bad_shape")
        .otherwise("ok")
    )
    return (
        pages.withColumn("_sealed", when(status == HTTP_OK, parse_with_checksum(body)))
        .withColumn(
            "n_records",
            array_size(try_variant_get(parsed, "$[0][1]", "array<variant>")),
        )
        .withColumn("verdict", verdict)
        .select(
            *PAGE_KEY,
            "verdict",
            when(is_valid_page(), json_integer(parsed, "$[0][0].pages")).alias("pages"),
            when(is_valid_page(), json_integer(parsed, "$[0][0].total")).alias("total"),
            when(is_valid_page(), col("n_records").cast("bigint")).alias("n_records"),
            "fetched_at",
        )
    )


def is_valid_page() -> Column:
    """Check whether an envelope belongs to a valid page."""
    return col("verdict") == "ok"


def is_terminal_page() -> Column:
    """Check whether pagination stops at this envelope: the page is invalid or reports no further pages."""
    return ~is_valid_page() | (col("page") >= coalesce("pages", lit(1)))
