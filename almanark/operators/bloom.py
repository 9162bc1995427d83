"""A distributed Bloom filter stored as a table, so it has no size limit and is never collected to one machine.

Each row is a block of eight 64-bit words. A key sets one bit in every word of one block (Putze, Sanders
and Singler, 2007), so building takes a single aggregation and probing takes a single join.
"""

import math
import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    call_function,
    coalesce,
    col,
    lit,
    pmod,
    shiftrightunsigned,
    xxhash64,
)

# Gives a false positive rate of about 0.2% using under two bytes per key.
BITS_PER_KEY = 14

_WORDS_PER_BLOCK = 8


def build_bloom_filter(
    df: DataFrame, key: str, bits_per_key: int = BITS_PER_KEY
) -> DataFrame:
    """Build a Bloom filter on ``key``. Every row includes ``n_blocks``, so a stored filter is self-describing."""
    n_blocks = max(math.ceil(df.count() * bits_per_key / (64 * _WORDS_PER_BLOCK)), 1)
    words = (bit_or(_bit_mask(i)).alias(f"word_{i}") for i in range(_WORDS_PER_BLOCK))
    blocks_df = _with_hash_columns(df, key, n_blocks).groupBy("block").agg(*words)
    return blocks_df.withColumn("n_blocks", lit(n_blocks).cast("bigint"))


def probe_bloom_filter(
    df: DataFrame, key: str, blocks_df: DataFrame, output_column: str
) -> DataFrame:
    """Add a boolean ``output_column`` that is false only for keys that are definitely not in the filter."""
    metadata = blocks_df.select("n_blocks").first()
    if metadata is None:
        return df.withColumn(output_column, lit(False))
    all_bits_set = reduce(
        operator.and_,
        (
            col(f"word_{i}").bitwiseAND(_bit_mask(i)) != 0
            for i in range(_WORDS_PER_BLOCK)
        ),
    )
    joined_df = _with_hash_columns(df, key, metadata.n_blocks).join(
        blocks_df, "block", "left"
    )
    return joined_df.select(
        *df.columns, coalesce(all_bits_set, lit(False)).alias(output_column)
    )


def _with_hash_columns(df: DataFrame, key: str, n_blocks: int) -> DataFrame:
    return df.withColumns(
        {"block": pmod(xxhash64(key), lit(n_blocks)), "_bits": xxhash64(key, lit(1))}
    )


def _bit_mask(word_index: int) -> Column:
    """Return a key's single-bit mask for a word. Each word uses a separate six-bit slice of the key's hash."""
    position = shiftrightunsigned("_bits", 6 * word_index).bitwiseAND(63).cast("int")
    return call_function("shiftleft", lit(1).cast("bigint"), position)
