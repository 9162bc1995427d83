"""Extract records from page bodies in Python, with memory usage independent of the number of pages.

Spark sends Python batches of up to 10,000 rows or 64 MB, and the parsed records take several times that size.
Bodies are therefore sent in small chunks, so a worker holds only a few megabytes plus the page it is parsing.
Unlike lowering the batch size, this requires no configuration of the session that runs the job.
"""

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode_outer,
    length,
    lit,
    sequence,
    substring,
    transform,
)
from pyspark.sql.types import StructType

BODY_CHUNK_BYTES = 256


def explode_bodies(
    pages: DataFrame, parse_body: Callable[[str], Iterable[str]]
) -> DataFrame:
    """Explode each ``body`` into one ``payload`` row per string from ``parse_body``, keeping the other columns."""
    passthrough_schema = pages.drop("body").schema
    schema = StructType(list(passthrough_schema)).add("payload", "string")

    def parse_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A body's chunks are consecutive within one task, but may span batches.
        body = bytearray()
        for batch in batches:
            *columns, chunks = batch.columns
            indices, payloads = [], []
            for index, chunk in enumerate(chunks.to_pylist()):
                body += chunk
                if len(chunk) < BODY_CHUNK_BYTES:
                    payloads += parse_body(body.decode())
                    indices += [index] * (len(payloads) - len(indices))
                    body.clear()
            if payloads:
                yield pa.record_batch(
                    [*(column.take(indices) for column in columns), pa.array(payloads)],
                    schema.names,
                )

    return pages.select(
        *passthrough_schema.names, explode_outer(_split_body(col("body")))
    ).mapInArrow(parse_batches, schema)


def _split_body(body: Column) -> Column:
    """Split the body into chunks of ``BODY_CHUNK_BYTES`` bytes. A shorter, possibly empty chunk marks the end."""

    def split_into_chunks(data: Column) -> Column:
        offsets = sequence(lit(1), length(data) + 1, lit(BODY_CHUNK_BYTES))
        return transform(
            offsets, lambda offset: substring(data, offset, BODY_CHUNK_BYTES)
        )

    # Bind the bytes to a lambda variable so the body is encoded once rather than once per chunk.
    return transform(array(body.cast("binary")), split_into_chunks)[0]
