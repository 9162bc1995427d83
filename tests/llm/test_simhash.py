"""Test SimHash against a bit-by-bit reference implementation and an all-pairs comparison."""

import random
import re
from itertools import combinations

import pytest
import xxhash

from almanark.llm import queries
from almanark.llm.simhash import (
    CELL_SIZE,
    cell_masks,
    drop_near_duplicates,
    find_near_duplicates,
    link_fingerprints,
    simhash,
)
from almanark.sources.literals import create_literal_df
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import (
    write_corpus,
    documents,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    read_corpus_rows,
    split_words,
)


def compute_reference_simhash(text):
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = (
        [words[start : start + 3] for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def signed(value):
    return value - (value >> 63 << 64)


def find_connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if dst not in components[src]:
            components |= dict.fromkeys(
                merged := components[src] | components[dst], merged
            )
    return components


def cluster_by_hamming_distance(fingerprints):
    return find_connected_components(
        fingerprints,
        [
            (a, b)
            for a in fingerprints
            for b in fingerprints
            if ((a ^ b) % 2**64).bit_count() <= 3
        ],
    )


def compute_expected_cluster_labels(rows):
    fingerprints = [
        (doc_id, compute_reference_simhash(text)) for doc_id, text, *_ in rows
    ]
    clusters = cluster_by_hamming_distance({value for _, value in fingerprints})
    return [
        (
            doc_id,
            value,
            min(
                (
                    n
                    for n, other in fingerprints
                    if other in clusters[value] and n is not None
                ),
                default=None,
            ),
        )
        for doc_id, value in fingerprints
    ]


def make_near_duplicate_rows():
    words = generate_text(1500, "base").split()
    variants = [
        " ".join([*words[:index], "changed", *words[index + 1 :]])
        for index in range(0, 1500, 100)
    ]
    return [
        *enumerate(
            [
                *variants,
                "two words",
                "TWO\twords",
                *(generate_text(50, n) for n in range(20)),
            ],
            10,
        ),
        *make_edge_case_rows(),
    ]


@pytest.mark.parametrize(
    "text", ["", "a", "A b", "a b c d", "É é x", "x y " * 40_000], ids=range(6)
)
def test_simhash_matches_reference(text):
    assert simhash(text.encode()) == signed(compute_reference_simhash(text))


@pytest.mark.parametrize(
    ("n_fingerprints", "n_masks"),
    [(0, 1), (10**5, 1), (10**7, 4), (10**11, 10), (10**13, 20)],
)
def test_masks_bound_cell_size_and_tolerate_any_three_bit_difference(
    n_fingerprints, n_masks
):
    masks = cell_masks(n_fingerprints)
    assert len(masks) == n_masks and all(
        n_fingerprints / 2 ** mask.bit_count() <= 4 * CELL_SIZE for mask in masks
    )
    differences = map(sum, combinations([1 << bit for bit in range(64)], 3))
    assert all(
        any(not mask & difference for mask in masks) for difference in differences
    )


@pytest.mark.parametrize(("tile_size", "cell_size"), [(2048, 32_768), (16, 40)])
def test_connected_components_are_independent_of_tile_and_cell_size(
    spark, tile_size, cell_size
):
    rng, fingerprints = random.Random(6), {0, 7, 15, 2**64 - 1, 2**63}
    for _ in range(60):
        value = rng.getrandbits(64)
        for _ in range(8):
            fingerprints.add(
                value := value
                ^ sum(
                    1 << bit for bit in rng.sample(range(64), rng.choice([1, 3, 3, 4]))
                )
            )
    fingerprints |= {
        value ^ (1 << high_bit) ^ (1 << low_bit)
        for high_bit in range(24)
        for low_bit in range(high_bit)
    }
    fingerprints = set(map(signed, fingerprints))
    df = create_literal_df(
        spark, [(value,) for value in fingerprints], "fingerprint long"
    )
    edges = collect_sorted_rows(link_fingerprints(df, 3, tile_size, cell_size))
    assert find_connected_components(
        fingerprints, edges
    ) == cluster_by_hamming_distance(fingerprints)
    assert len(edges) < 4 * len(fingerprints)


def test_clusters_edge_case_rows_and_keeps_one_row_per_cluster(spark):
    docs = documents(spark, make_near_duplicate_rows())
    expected = compute_expected_cluster_labels(make_near_duplicate_rows())
    assert len({value for _, value, cluster_id in expected if cluster_id == 10}) > 1
    assert collect_sorted_rows(find_near_duplicates(docs)) == sort_rows(
        (n, signed(value), cluster_id) for n, value, cluster_id in expected
    )
    deduped = drop_near_duplicates(docs).toArrow()
    assert collect_sorted_rows(deduped, "doc_id") == sort_rows(
        {(cluster_id,) for *_, cluster_id in expected}
    )
    assert deduped.column_names == docs.columns and set(
        collect_sorted_rows(deduped)
    ) <= set(collect_sorted_rows(docs))


def test_report_matches_all_pairs_comparison(spark, sample_data, tmp_path):
    rows = [*read_corpus_rows(sample_data)[:300], (5000, None)]
    report = queries.near_copy_report(spark, write_corpus(tmp_path, rows))
    assert collect_sorted_rows(report) == [
        (doc_id, f"{value:016x}", cluster_id)
        for doc_id, value, cluster_id in compute_expected_cluster_labels(rows)
    ]
