"""Test paragraph fingerprints against exact set differences of the paragraphs."""

from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st

from almanark.llm.fingerprints import (
    DEFAULT_CELLS,
    compare_snapshots,
    compare_versions,
    fingerprint_documents,
)
from almanark.llm.paragraph_sketch import Sketch, paragraph_digests
from almanark.sources.literals import create_literal_df
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import documents, sort_rows, make_edge_case_rows


def make_paragraphs(numbers):
    return "\n".join(f"paragraph {number}" for number in numbers)


TEXT_PAIRS = [
    (None, ""),
    (" \n\n", "new"),
    ("a\nb\nc", " c\r\n\nb\na\n"),
    ("same\nsame\nsame\nend", "same\nend"),
    (make_paragraphs(range(20_000)), make_paragraphs(range(2, 20_001))),
    (make_paragraphs(range(60)), make_paragraphs(range(30, 90))),
]

_DIGESTS = st.sets(st.integers(-(2**63), 2**63 - 1), max_size=30)


def compute_expected_diff(old_text, new_text):
    old_digests, new_digests = (
        set(paragraph_digests((text or "").encode())) for text in (old_text, new_text)
    )
    counts = [
        Counter(line.strip() for line in (text or "").split("\n") if line.strip())
        for text in (old_text, new_text)
    ]
    total = counts[0].total() + counts[1].total()
    similarity = 2 * (counts[0] & counts[1]).total() / total if total else 1
    return (
        sorted(old_digests - new_digests),
        sorted(new_digests - old_digests),
        pytest.approx(similarity),
    )


@given(_DIGESTS, _DIGESTS, st.sampled_from([3, 24, 96]))
def test_peel_returns_exact_diff_or_none(old, new, n_cells):
    restored = Sketch.from_text(Sketch.of(old, n_cells).to_text())
    assert restored.size() == len(old)
    assert (restored - Sketch.of(new, n_cells)).peel() in (
        None,
        (sorted(old - new), sorted(new - old)),
    )


def test_compare_versions_returns_paragraph_diffs_and_retries_only_large_diffs(spark):
    new_versions = create_literal_df(
        spark,
        [(index, new) for index, (_, new) in enumerate(TEXT_PAIRS)],
        "doc_id long, new string",
    )
    docs = documents(
        spark, [(index, old) for index, (old, _) in enumerate(TEXT_PAIRS)]
    ).join(new_versions, "doc_id")
    actual = compare_versions(docs, ["new"]).select("doc_id", "new.*").toArrow()
    expected = [
        (index, *compute_expected_diff(*pair)) for index, pair in enumerate(TEXT_PAIRS)
    ]
    assert (
        collect_sorted_rows(actual, "doc_id", "removed", "added", "likeness")
        == expected
    )
    assert [
        n_cells > DEFAULT_CELLS
        for _, n_cells in collect_sorted_rows(actual, "doc_id", "n_cells")
    ] == [False] * 5 + [True]


def test_compare_snapshots_returns_paragraph_diffs(spark):
    old_rows = [
        *((index, text) for index, (text, _) in enumerate(TEXT_PAIRS)),
        (7, "gone"),
        (7, "gone"),
        (None, "unnamed"),
    ]
    new_rows = [
        *((index, text) for index, (_, text) in enumerate(TEXT_PAIRS)),
        (8, "came"),
    ]
    actual = compare_snapshots(documents(spark, old_rows), documents(spark, new_rows))
    pairs = {**dict(enumerate(TEXT_PAIRS)), 7: ("gone", None), 8: (None, "came")}
    assert collect_sorted_rows(actual.drop("n_cells")) == [
        (index, *compute_expected_diff(*pair)) for index, pair in pairs.items()
    ]


def test_fingerprints_have_fixed_size_and_depend_only_on_text(spark):
    def compute_fingerprint(text):
        return Sketch.of(
            paragraph_digests((text or "").encode()), DEFAULT_CELLS
        ).to_text()

    actual = collect_sorted_rows(
        fingerprint_documents(documents(spark, make_edge_case_rows()))
    )
    assert actual == sort_rows(
        (doc_id, compute_fingerprint(text)) for doc_id, text, _ in make_edge_case_rows()
    )
    assert {len(fingerprint) for _, fingerprint in actual} == {512}


def test_empty_input_returns_no_rows(spark):
    empty_docs = documents(spark, [])
    assert (
        fingerprint_documents(empty_docs).isEmpty()
        and compare_snapshots(empty_docs, empty_docs).isEmpty()
    )
