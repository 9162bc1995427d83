"""Test exact deduplication against a Python reference that groups documents by text."""

from collections import defaultdict

import pytest

from almanark.llm.exact_dedup import (
    MAX_FILTER_WORDS,
    build_duplicate_filter,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import documents, sort_rows, make_edge_case_rows

DUPLICATE_GROUP_TEXTS = [
    f"group of {size}" for size in (1, 2, 3, 4, 5, 64, 301) for _ in range(size)
]
ROWS = [
    *enumerate(
        [
            *DUPLICATE_GROUP_TEXTS,
            *(f"unique {n}" for n in range(500)),
            "Group of 2",
            "group of 2 ",
        ]
    ),
    *make_edge_case_rows(),
]


def get_expected_groups():
    ids_by_text = defaultdict(list)
    for doc_id, text, *_ in ROWS:
        ids_by_text[text or ""].append(doc_id)
    return [
        (doc_ids, max(set(doc_ids) - {None}, default=None))
        for doc_ids in ids_by_text.values()
    ]


@pytest.mark.parametrize("max_filter_words", [MAX_FILTER_WORDS, 1])
def test_duplicate_groups_are_exact_regardless_of_filter_saturation(
    spark, max_filter_words
):
    actual = find_exact_duplicates(documents(spark, ROWS), max_filter_words).toArrow()
    expected = [
        (doc_id, keep_id, len(doc_ids))
        for doc_ids, keep_id in get_expected_groups()
        for doc_id in doc_ids
    ]
    assert collect_sorted_rows(actual, "doc_id", "keep_id", "group_size") == sort_rows(
        expected
    )
    assert collect_sorted_rows(actual.filter(actual["kept"]), "doc_id") == sort_rows(
        (keep_id,) for _, keep_id in get_expected_groups()
    )


def test_keeps_one_row_per_text_and_preserves_columns(spark):
    docs = documents(spark, ROWS)
    deduped = drop_exact_duplicates(docs).toArrow()
    assert deduped.column_names == docs.columns and set(
        collect_sorted_rows(deduped)
    ) <= set(collect_sorted_rows(docs))
    assert collect_sorted_rows(deduped, "doc_id") == sort_rows(
        (keep_id,) for _, keep_id in get_expected_groups()
    )


def test_most_unique_rows_skip_shuffle(spark, capsys):
    digests = spark.range(20_000).selectExpr(
        "id", "sha2(string(if(id < 1000, id div 2, id)), 256) AS digest"
    )
    unique, candidates = build_duplicate_filter(digests).split(digests)
    candidate_ids = [doc_id for (doc_id,) in collect_sorted_rows(candidates, "id")]
    assert (
        candidate_ids[:1000] == list(range(1000))
        and len(candidate_ids) < 1000 + 0.03 * 19_000
    )
    unique.explain()
    assert "Exchange hashpartitioning" not in capsys.readouterr().out
