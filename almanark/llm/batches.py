"""Apply Python functions to Arrow batches in chunks of bounded size."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from almanark.session import register_module_by_value

register_module_by_value(__name__)

CHUNK_BYTES = 4 * 2**20


def map_chunks(
    rows: DataFrame, compute: Callable[[list[tuple]], Sequence[Sequence]], schema: str
) -> DataFrame:
    """Apply ``compute`` to each chunk of rows. It must return the output columns described by ``schema``.

    A chunk is at most ``CHUNK_BYTES`` unless it is a single row. Row order is preserved within each task.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            if columns := compute(chunk):
                yield pa.record_batch(list(columns), schema=arrow_schema)

    return rows.mapInArrow(process_batches, schema)


def flat_map(
    rows: DataFrame, compute: Callable[..., Iterable[tuple]], schema: str
) -> DataFrame:
    """Call ``compute`` with each row's values. It must return zero or more rows matching ``schema``."""
    return map_chunks(
        rows,
        lambda chunk: list(zip(*(output for row in chunk for output in compute(*row)))),
        schema,
    )


def iter_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[list[tuple]]:
    """Yield lists of row tuples, splitting each batch until it fits in ``CHUNK_BYTES`` or is a single row."""
    for batch in batches:
        if batch.num_rows > 1 and batch.nbytes > CHUNK_BYTES:
            midpoint = batch.num_rows // 2
            yield from iter_chunks([batch.slice(0, midpoint), batch.slice(midpoint)])
        elif batch.num_rows:
            yield list(zip(*(column.to_pylist() for column in batch.columns)))
