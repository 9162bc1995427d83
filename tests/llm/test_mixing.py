"""Test source mixing against a Python reference that allocates the word budget."""

import math
import random
from collections import Counter, defaultdict

import pytest

from almanark.llm import queries
from almanark.llm.mixing import cycling_weights, mix_sources, plan_mix, source_targets
from almanark.session import settings
from almanark.sources.literals import create_literal_df
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import (
    documents,
    sort_rows,
    make_edge_case_rows,
    read_corpus_rows,
    split_words,
)


def make_skewed_rows():
    rng = random.Random(3)
    sources = ["hot"] * 300 + ["Zed", "mid", "é"] * 40 + ["tiny"] * 2
    rows = [
        (n, "word " * rng.choice([1, 5, 5, 40, 900]), source)
        for n, source in enumerate(sources)
    ]
    return [*rows, (8000, "", "wordless"), *make_edge_case_rows()]


def compute_expected_targets(sizes, weights, budget):
    """Compute targets by iteratively capping sources over their limit and redistributing the remaining budget."""
    capped = {}
    while uncapped_weight := sum(
        weight for source, weight in weights.items() if source not in capped
    ):
        words_per_weight = (budget - sum(capped.values())) / uncapped_weight
        targets = {
            source: words_per_weight * weight for source, weight in weights.items()
        } | capped
        newly_capped = {
            source: 3 * sizes[source]
            for source in weights
            if targets[source] > 3 * sizes[source]
        }
        if not newly_capped:
            return targets
        capped |= newly_capped
    return dict.fromkeys(weights, 0) | capped


def assert_valid_plan(plan, rows):
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(split_words(text))
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    targets = compute_expected_targets(
        sizes,
        {source: index % 3 + 1 for index, source in enumerate(sorted_sources)},
        sizes.total(),
    )
    assert collect_sorted_rows(plan, "doc_id", "size") == sort_rows(
        (doc_id, len(split_words(text))) for doc_id, text, _ in rows
    )

    sampled_words = Counter()
    max_doc_size = defaultdict(int)
    for source, size, source_size, target, copies in collect_sorted_rows(
        plan, "source", "size", "source_size", "target", "copies"
    ):
        sampling_rate = targets[source] / source_size if source_size else 0
        assert (source_size, target) == (sizes[source], pytest.approx(targets[source]))
        assert math.floor(sampling_rate) <= copies <= math.ceil(sampling_rate) <= 3
        sampled_words[source] += size * copies
        max_doc_size[source] = max(max_doc_size[source], size)
    assert all(
        abs(sampled_words[source] - targets[source]) <= max_doc_size[source]
        for source in sizes
    )


def test_sample_mix_meets_targets(spark, sample_data):
    mix = queries.source_mix(spark, sample_data).toArrow()
    assert_valid_plan(mix, read_corpus_rows(sample_data))
    assert all(
        taken == size * copies
        for taken, size, copies in collect_sorted_rows(mix, "taken", "size", "copies")
    )


def test_skewed_mix_meets_targets_and_is_independent_of_partitioning(spark):
    docs = documents(spark, make_skewed_rows())
    plan = plan_mix(docs, cycling_weights(docs)).drop("key").toArrow()
    assert_valid_plan(plan, make_skewed_rows())

    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        mixed = mix_sources(docs.repartition(5), cycling_weights(docs)).toArrow()
    expected = [
        row[:2]
        for row in collect_sorted_rows(plan, "doc_id", "source", "copies")
        for _ in range(row[2])
    ]
    assert collect_sorted_rows(mixed, "doc_id", "source") == expected
    assert mixed.column_names == docs.columns and set(
        collect_sorted_rows(mixed)
    ) <= set(collect_sorted_rows(docs))


@pytest.mark.parametrize("share", [0.2, 1.9, 50])
def test_targets_handle_unweighted_sources_across_budgets(spark, share):
    sizes = {"a": 10, "b": 200, "c": 1000, "d": 50, None: 70}
    weights = {"a": 5, "b": 3, "c": 1, "d": 0, None: 2}
    weights_df = create_literal_df(
        spark,
        [*weights.items(), ("absent", 9), ("d", None)],
        "source string, weight int",
    )
    actual = source_targets(
        create_literal_df(spark, sizes.items(), "source string, source_size long"),
        weights_df,
        share,
        3,
    )
    assert dict(collect_sorted_rows(actual, "source", "target")) == pytest.approx(
        compute_expected_targets(sizes, weights, share * 1330)
    )
