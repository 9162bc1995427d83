"""Removing exact copies behind a two-pass Bloom filter, with built-in functions only.

The first pass sets each text's bits in a counting Bloom filter and keeps the bits that were set more than
once. The second pass probes those bits: a text that misses one is certainly unique and passes straight
through, and only the others are shuffled and compared by their SHA-256.

Texts are equal if they are identical; null equals empty. The row with the largest id stays, and a null id
is the smallest. Of rows that tie, repeated rows included, exactly one stays.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    bit_xor,
    broadcast,
    call_function,
    col,
    count,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    sha2,
    shiftright,
    shiftrightunsigned,
    struct,
    to_json,
    when,
    xxhash64,
)

from almanark.llm.documents import doc_id, text_or_empty
from almanark.operators.layout import get_shuffle_partitions
from almanark.sources.scratch import materialize

# The most 64-bit words that are broadcast. They tell some 30 million repeated texts from the rest with 3%
# false alarms; with more, further unique rows are shuffled, and the result stays exact.
MAX_FILTER_WORDS = 2**22

# A text sets one bit in each quarter of one word.
_N_HASHES = 4


@dataclass(frozen=True)
class DuplicateFilter:
    """The Bloom filter of possibly repeated digests: its non-zero ``words``, folded to ``max_words`` places."""

    words: DataFrame
    n_words: int
    max_words: int

    def split(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """The rows whose ``digest`` is certainly unique, and the others. Neither part is shuffled."""
        placed = rows.withColumn("place", _word_index(self.n_words) % self.max_words)
        probed = placed.join(broadcast(self.words), "place", "left")
        suspect = col("bits").bitwiseAND(_bit_mask()).eqNullSafe(_bit_mask())
        return probed.filter(~suspect).select(rows.columns), probed.filter(
            suspect
        ).select(rows.columns)


def build_duplicate_filter(
    rows: DataFrame, max_words: int = MAX_FILTER_WORDS
) -> DuplicateFilter:
    """The first pass over the rows' hexadecimal ``digest``. Tasks exchange filter words, never rows.

    A bit's counter is kept as two bits, "ever set" and "set an odd number of times", which merge by OR and
    XOR. They count up to two. If they don't account for all of a word's insertions, one has overflowed, and
    all the word's bits are taken as repeated.
    """
    n_words = max(rows.count(), 1)
    counters = (
        rows.select(_word_index(n_words).alias("word"), _bit_mask().alias("mask"))
        .groupBy("word")
        .agg(
            bit_or("mask").alias("seen"),
            bit_xor("mask").alias("odd"),
            count("*").alias("insertions"),
        )
    )
    twice = col("seen").bitwiseXOR(col("odd"))
    exact = bit_count("odd") + 2 * bit_count(twice) == _N_HASHES * col("insertions")
    words = (
        counters.withColumn("bits", when(exact, twice).otherwise(col("seen")))
        .filter(bit_count("bits") >= _N_HASHES)
        .groupBy((col("word") % max_words).alias("place"))
        .agg(bit_or("bits").alias("bits"))
    )
    return DuplicateFilter(materialize(words), n_words, max_words)


def find_exact_duplicates(
    docs: DataFrame, max_filter_words: int = MAX_FILTER_WORDS
) -> DataFrame:
    """One row per document, with what becomes of its group of equal texts.

    The columns are ``doc_id``, the ``keep_id`` of the row that stays, ``group_size``, whether this row is
    ``kept``, and the text's SHA-256 as ``digest``.
    """
    rows = materialize(
        docs.select(doc_id(), _digest(), monotonically_increasing_id().alias("serial"))
    )
    unique, suspects = build_duplicate_filter(rows, max_filter_words).split(rows)

    # A group is summed up in parts, so that only one row per part meets the rest of the group.
    suspects = suspects.withColumn(
        "part", pmod(xxhash64("serial"), lit(get_shuffle_partitions(docs)))
    )
    parts = suspects.groupBy("digest", "part").agg(
        F.max(struct("doc_id", "serial")).alias("best"), count("*").alias("size")
    )
    group = Window.partitionBy("digest")
    groups = parts.withColumns(
        {"best": F.max("best").over(group), "size": F.sum("size").over(group)}
    )
    compared = suspects.join(groups, ["digest", "part"]).select(
        "doc_id",
        col("best.doc_id").alias("keep_id"),
        col("size").alias("group_size"),
        (col("serial") == col("best.serial")).alias("kept"),
        "digest",
    )
    return compared.union(
        unique.select("doc_id", "doc_id", lit(1), lit(True), "digest")
    )


def drop_exact_duplicates(
    docs: DataFrame, max_filter_words: int = MAX_FILTER_WORDS
) -> DataFrame:
    """The documents that stay, with all their columns. A task sends on at most one row per suspected text."""
    rows = docs.select(_digest(), doc_id(), struct("*").alias("row"))
    unique, suspects = build_duplicate_filter(rows, max_filter_words).split(rows)
    merit = struct("doc_id", xxhash64(to_json("row")))
    winners = suspects.groupBy("digest").agg(max_by("row", merit).alias("row"))
    return unique.select("row.*").union(winners.select("row.*"))


def _digest() -> Column:
    return sha2(text_or_empty(), 256).alias("digest")


def _word_index(n_words: int) -> Column:
    return shiftrightunsigned(xxhash64("digest"), 4 * _N_HASHES) % n_words


def _bit_mask() -> Column:
    def bit(probe: int) -> Column:
        position = shiftright(xxhash64("digest"), 4 * probe).bitwiseAND(15) + 16 * probe
        return call_function("shiftleft", lit(1).cast("bigint"), position.cast("int"))

    return sum(map(bit, range(1, _N_HASHES)), bit(0))
