"""Test that sharding produces balanced shards, contiguous slots and few cross-shard links."""

import random
import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq

from almanark.llm import queries
from almanark.llm.sharding import assign_shards, write_shards
from almanark.sources.literals import create_literal_df
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import documents, make_edge_case_rows, read_corpus_rows

LINKS_SCHEMA = "doc_id long, other_id long"


def assert_shards_balanced_and_contiguous(sharded, n_shards):
    base_size, remainder = divmod(sharded.num_rows, n_shards)
    expected = [
        (shard, slot)
        for shard in range(n_shards)
        for slot in range(base_size + (shard < remainder))
    ]
    assert collect_sorted_rows(sharded, "shard", "slot") == expected


def test_sample_layout_colocates_duplicate_texts(spark, sample_data):
    layout = queries.shard_layout(spark, sample_data).toArrow()
    rows = read_corpus_rows(sample_data)
    assert_shards_balanced_and_contiguous(layout, 24)
    expected = [
        (doc_id, len(text.encode()) + 8, zlib.crc32(text.encode()), "rows", None)
        for doc_id, text, _ in rows
    ]
    assert collect_sorted_rows(
        layout, "doc_id", "size", "text_crc32", "law", "grown_shard"
    ) == sorted(expected)
    shard_by_id = dict(collect_sorted_rows(layout, "doc_id", "shard"))
    shards_by_text = defaultdict(set)
    for doc_id, text, _ in rows:
        shards_by_text[text].add(shard_by_id[doc_id])
    assert len(shards_by_text) < len(rows) and all(
        len(shards) == 1 for shards in shards_by_text.values()
    )


def test_full_shards_swap_documents_to_colocate_communities(spark):
    rng = random.Random(2)
    links = [
        (n, n // 20 * 20 + offset)
        for n in range(240)
        for offset in rng.sample(range(20), 6)
    ]
    sharded = assign_shards(
        spark.range(240).toDF("doc_id"),
        create_literal_df(spark, links, LINKS_SCHEMA),
        4,
        4,
    ).toArrow()
    assert_shards_balanced_and_contiguous(sharded, 4)
    shard_by_id = dict(collect_sorted_rows(sharded, "doc_id", "shard"))
    # With random assignment, 75% of the links would cross shards.
    assert sum(shard_by_id[src] != shard_by_id[dst] for src, dst in links) < 0.4 * len(
        links
    )


def test_oversized_group_fills_a_shard_despite_edge_case_rows_and_links(spark):
    docs = documents(spark, [*((n, "copy") for n in range(90)), *make_edge_case_rows()])
    edge_case_links = [
        (5, 5),
        (5, 0),
        (5, 0),
        (None, 1),
        (7, 12345),
        (9007, 9008),
        (9001, 9007),
    ]
    links = create_literal_df(
        spark, [*((n, 0) for n in range(1, 40)), *edge_case_links], LINKS_SCHEMA
    )
    sharded = assign_shards(
        docs.withColumn("shard", docs.source), links, 5, max_sweeps=1
    ).toArrow()
    assert_shards_balanced_and_contiguous(sharded, 5)
    assert collect_sorted_rows(sharded, *docs.columns) == collect_sorted_rows(docs)
    assert (
        max(
            Counter(
                shard
                for n, shard in collect_sorted_rows(sharded, "doc_id", "shard")
                if n in range(40)
            ).values()
        )
        >= 19
    )


def test_writes_shards_in_slot_order_without_links(spark, tmp_path):
    sharded = assign_shards(
        spark.range(7).toDF("doc_id"), create_literal_df(spark, [], LINKS_SCHEMA), 2
    )
    write_shards(sharded, str(tmp_path / "out"))
    slots = [
        pq.read_table(tmp_path / "out" / f"shard={shard}")["slot"].to_pylist()
        for shard in range(2)
    ]
    assert slots == [[0, 1, 2, 3], [0, 1, 2]]
