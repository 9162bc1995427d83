"""Test the helpers shared by several operators: prefix sums, chunking and the tokenizer."""

import os
import random
from bisect import bisect_right
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, floor, lit, spark_partition_id

from almanark import session
from almanark.llm.batches import CHUNK_BYTES, iter_chunks
from almanark.llm.prefix_sums import bucket_index, with_rank, with_prefix_sum
from almanark.llm.tokenizer import ByteTokenizer
from almanark.sources.literals import create_literal_df
from tests.comparing import collect_sorted_rows


def test_prefix_sum_matches_exclusive_running_total(spark):
    rng = random.Random(1)
    rows = [
        (index, rng.choice(["hot"] * 8 + ["cold", None]), rng.randint(0, 9))
        for index in range(300)
    ]
    totals, expected = Counter(), []
    for index, team, amount in rows:
        expected.append((index, totals[team]))
        totals[team] += amount
    df = create_literal_df(spark, rows, "id int, team string, amount int")
    actual = with_prefix_sum(
        df, ["team"], floor(col("id") / 37), ["id"], col("amount"), "before"
    )
    assert collect_sorted_rows(actual, "id", "before") == expected


def test_rank_distributes_hot_key_and_is_independent_of_partition_count(spark):
    def collect_ranks(n_partitions):
        conf = {
            "spark.sql.shuffle.partitions": str(n_partitions),
            "spark.sql.adaptive.enabled": "false",
        }
        with session.settings(spark, conf):
            ranked = with_rank(
                spark.range(2000).withColumn("team", lit("hot")),
                ["team"],
                ["id"],
                "rank",
            )
            return collect_sorted_rows(
                ranked.select("rank", "id", spark_partition_id())
            )

    serial_rows = collect_ranks(1)
    parallel_rows = collect_ranks(16)
    assert [row[:2] for row in serial_rows] == [row[:2] for row in parallel_rows]
    assert [row[0] for row in parallel_rows] == list(range(2000))
    assert max(Counter(row[2] for row in parallel_rows).values()) < 2000 / 3


@pytest.mark.parametrize("cuts", [[], [3], [-(2**63), 0, 0, 2, 7], [0.5, 2.0, 1e30]])
def test_bucket_index_matches_bisect_right(spark, cuts):
    actual = spark.range(-1, 9).select("id", bucket_index(col("id"), cuts))
    assert collect_sorted_rows(actual) == [
        (value, bisect_right(cuts, value)) for value in range(-1, 9)
    ]


def test_chunks_respect_size_limit_without_splitting_rows():
    texts = [b"x" * size for size in [CHUNK_BYTES // 3] * 7 + [2 * CHUNK_BYTES, 0]]
    chunks = list(iter_chunks([pa.record_batch({"text": texts})]))
    assert [text for chunk in chunks for (text,) in chunk] == texts
    assert all(
        len(chunk) == 1 or sum(len(text) for (text,) in chunk) <= CHUNK_BYTES
        for chunk in chunks
    )


@settings(deadline=None)
@given(
    st.lists(
        st.text(max_size=5)
        | st.sampled_from([" ", "\n", "'s", "\x1c", "\x85", "the", "<|endoftext|>"])
    )
)
def test_tokenizer_matches_reference_library(tokenizer, true_ids, parts):
    assert tokenizer.encode("".join(parts)) == true_ids("".join(parts))


@pytest.mark.parametrize(
    "text", [" " * 1_100_000 + "x", "ab" * 100_000], ids=["blanks", "one word"]
)
def test_tokenizer_handles_very_long_pre_tokens(tokenizer, true_ids, text):
    assert tokenizer.encode(text) == true_ids(text)


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        ByteTokenizer(str(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")))
