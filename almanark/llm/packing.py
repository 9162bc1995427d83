"""Pack documents into training sequences using best-fit bin packing on a histogram of lengths.

Pieces of equal length are interchangeable, as are sequences with equal free space. Best-fit decreasing can
therefore run on counts, with time and memory that depend only on the capacity. Each piece is then assigned
to a planned slot by its rank among pieces of the same length.

A null or empty text becomes one piece containing only the end-of-document token. Every row is packed, including
duplicates and rows with a null id. Pieces of equal length are ordered by a hash of their columns.
"""

from bisect import bisect_left, insort
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    lit,
    make_valid_utf8,
    sort_array,
    struct,
)

from almanark.llm.batches import flat_map
from almanark.llm.documents import doc_id, text_or_empty
from almanark.llm.prefix_sums import with_rank
from almanark.llm.tokenizer import ByteTokenizer
from almanark.session import broadcast_with_modules
from almanark.sources.literals import create_literal_df
from almanark.sources.scratch import materialize

DEFAULT_CAPACITY = 1024
END_OF_DOCUMENT = 2


class SlotRun(NamedTuple):
    """Maps ``n_pieces`` equal-length pieces from ``first_rank`` to consecutive sequences, ``per_sequence`` in each."""

    slot_length: int
    first_rank: int
    n_pieces: int
    per_sequence: int
    first_sequence: int
    first_offset: int


def tokenize_and_split(
    docs: DataFrame,
    tokenizer: ByteTokenizer,
    capacity: int = DEFAULT_CAPACITY,
    eod_token_id: int = END_OF_DOCUMENT,
) -> DataFrame:
    """Tokenize each document, append ``eod_token_id``, and split it only if it exceeds ``capacity``.

    Every piece except the first has exactly ``capacity`` tokens. The columns are ``doc_id``, ``piece`` (zero-based),
    ``start`` (token offset in the document), ``length`` and ``ids`` (token ids as little-endian uint32).
    """
    broadcast_tokenizer = broadcast_with_modules(docs.sparkSession, tokenizer)

    def split_document(identifier: int | None, text: str) -> Iterator[tuple]:
        token_ids = np.array(
            [*broadcast_tokenizer.value.encode(text), eod_token_id], "<u4"
        )
        for piece_index, end in enumerate(
            range((len(token_ids) - 1) % capacity + 1, len(token_ids) + 1, capacity)
        ):
            start = max(end - capacity, 0)
            yield identifier, piece_index, start, end - start, token_ids[
                start:end
            ].tobytes()

    texts = docs.select(doc_id(), make_valid_utf8(text_or_empty()))
    return flat_map(
        texts,
        split_document,
        "doc_id bigint, piece int, start bigint, length bigint, ids binary",
    )


def plan_slots(histogram: Mapping[int, int], capacity: int) -> list[SlotRun]:
    """Plan slot assignments by running best-fit decreasing on a histogram of piece lengths.

    The plan size is bounded: each length adds at most two sequence ranges, so there are at most 2 * capacity
    ranges, and each range contains fewer than sqrt(2 * capacity) distinct lengths.
    """
    if not all(length is not None and 0 < length <= capacity for length in histogram):
        raise ValueError(f"pieces must have 1 to {capacity} tokens")
    runs = []
    # Ranges of consecutive sequences as (free space per sequence, first id, count), least free space first.
    ranges = [(capacity, 0, sum(histogram.values()))]
    for length, n_pieces in sorted(histogram.items(), reverse=True):
        n_assigned = 0
        while n_assigned < n_pieces:
            free_space, first_id, n_sequences = ranges.pop(
                bisect_left(ranges, (length,))
            )
            per_sequence = min(free_space // length, n_pieces - n_assigned)
            n_used = min(n_sequences, (n_pieces - n_assigned) // per_sequence)
            runs.append(
                SlotRun(
                    length,
                    n_assigned,
                    n_used * per_sequence,
                    per_sequence,
                    first_id,
                    capacity - free_space,
                )
            )
            n_assigned += n_used * per_sequence
            insort(ranges, (free_space - per_sequence * length, first_id, n_used))
            if n_used < n_sequences:
                insort(ranges, (free_space, first_id + n_used, n_sequences - n_used))
    return runs


def pack_pieces(pieces: DataFrame, capacity: int = DEFAULT_CAPACITY) -> DataFrame:
    """Assign each piece a ``sequence_id`` and ``offset`` based on its ``length``. Both start at 0 and leave no gaps.

    All input columns are materialized and shuffled once, so drop any unneeded columns first.
    """
    pieces = pieces.drop("sequence_id", "offset")
    rows = materialize(pieces.select("length", struct("*").alias("row")))
    histogram = dict(rows.groupBy("length").count().limit(capacity + 1).collect())
    schema = ", ".join(f"{name} bigint" for name in SlotRun._fields)
    plan = create_literal_df(
        pieces.sparkSession, plan_slots(histogram, capacity), schema
    )

    slot_index = col("rank") - col("first_rank")
    join_condition = (
        (col("length") == col("slot_length"))
        & (slot_index >= 0)
        & (slot_index < col("n_pieces"))
    )
    return (
        with_rank(rows, ["length"], ["row"], "rank")
        .join(broadcast(plan), join_condition)
        .select(
            "row.*",
            (
                col("first_sequence")
                + call_function("div", slot_index, col("per_sequence"))
            ).alias("sequence_id"),
            (
                col("first_offset")
                + slot_index % col("per_sequence") * col("slot_length")
            ).alias("offset"),
        )
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its concatenated ``ids`` and its pieces' ``doc_ids`` and ``lengths``."""
    pieces = sort_array(collect_list(struct("offset", "doc_id", "length", "ids")))
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(pieces.alias("pieces"))
        .select(
            "sequence_id",
            aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.length").alias("lengths"),
        )
    )
