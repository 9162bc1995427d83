"""Test substring deduplication against a brute-force reference that indexes every word window."""

import random

import pytest

from almanark.llm import documents as shared
from almanark.llm import substring_dedup
from almanark.llm.substring_dedup import find_repeated_spans, remove_repeated_spans
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import (
    documents,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    split_words,
)


def compute_expected_dedup_rows(rows, window):
    tokenized_docs = [(doc_id, split_words(text)) for doc_id, text, *_ in rows]
    min_id_by_window = {}
    for doc_id, words in sorted(doc for doc in tokenized_docs if doc[0] is not None):
        for start in range(len(words) - window + 1):
            min_id_by_window.setdefault(tuple(words[start : start + window]), doc_id)
    results = []
    for doc_id, words in tokenized_docs:
        starts = range(len(words) - window + 1) if doc_id is not None else []
        duplicate_starts = (
            start
            for start in starts
            if min_id_by_window[tuple(words[start : start + window])] < doc_id
        )
        removed_indices = {
            start + offset for start in duplicate_starts for offset in range(window)
        }
        deduped_text = " ".join(
            word for index, word in enumerate(words) if index not in removed_indices
        )
        results.append((doc_id, len(words), len(removed_indices), deduped_text))
    return sort_rows(results)


def make_shared_passages():
    """Return rows sharing passages below, at and above the window size at varied offsets, plus a frequent passage."""
    words = generate_text(400, "passage").split()

    def get_passage(start, end):
        return " ".join(words[start:end])

    texts = [
        get_passage(0, 400),
        *(
            f"{generate_text(prefix_length, n)} {get_passage(7, 7 + n)} {generate_text(30, -n)}"
            for n in (12, 13, 25, 49, 50, 51)
            for prefix_length in (0, 33)
        ),
        f"{generate_text(9, 1)} {get_passage(350, 400)}",
        f"{get_passage(200, 260)} {get_passage(100, 160)}",
        f"{get_passage(0, 120)} changed {get_passage(121, 200)}",
        "\n\t ".join(words[20:90]),
        get_passage(20, 90).upper(),
        f"{generate_text(60, 'own')} {generate_text(60, 'own')}",
        *("again " * n for n in (49, 300, 50, 120)),
        *(
            f"{generate_text(n, n)} {generate_text(64, 'common')}"
            for n in range(100, 160)
        ),
    ]
    return [
        *enumerate(texts),
        (-1, get_passage(300, 355)),
        (None, get_passage(0, 400)),
        *make_edge_case_rows(),
    ]


def test_span_removal_matches_brute_force(spark):
    rows = random.Random(1).sample(make_shared_passages(), len(make_shared_passages()))
    assert collect_sorted_rows(
        remove_repeated_spans(documents(spark, rows))
    ) == compute_expected_dedup_rows(rows, 50)


@pytest.mark.parametrize("window", [1, 11])
def test_two_word_vocabulary_matches_brute_force_without_broadcast(
    spark, monkeypatch, window
):
    monkeypatch.setattr(shared, "MAX_BROADCAST_ENTRIES", 0)
    rng = random.Random(window)
    rows = [
        (n, " ".join(rng.choices("ab", k=rng.randrange(60))))
        for n in rng.sample(range(999), 60)
    ]
    assert collect_sorted_rows(
        remove_repeated_spans(documents(spark, rows), window)
    ) == compute_expected_dedup_rows(rows, window)


def test_window_doubling_stops_when_no_candidates_remain(spark, monkeypatch):
    levels = []
    original_map_chunks = substring_dedup.map_chunks

    def spy_map_chunks(candidate_spans, probe_fn, schema):
        levels.append((probe_fn.keywords["length"], candidate_spans.count()))
        return original_map_chunks(candidate_spans, probe_fn, schema)

    monkeypatch.setattr(substring_dedup, "map_chunks", spy_map_chunks)
    assert find_repeated_spans(
        documents(spark, [(n, generate_text(200, n)) for n in range(5)])
    ).isEmpty()
    assert levels == [(13, 5)]

    levels.clear()
    docs = documents(
        spark,
        [*((n, generate_text(200, n)) for n in range(5)), (5, generate_text(200, 0))],
    )
    assert collect_sorted_rows(find_repeated_spans(docs), "doc_id", "start", "end") == [
        (5, 0, 200)
    ]
    assert levels == [(13, 6), (25, 2), (50, 2)]


def test_final_shuffle_skips_most_windows_of_cross_partition_duplicates(
    spark, monkeypatch
):
    probe_counts = {}
    original_map_chunks = substring_dedup.map_chunks

    def spy_map_chunks(candidate_spans, probe_fn, schema):
        probes = original_map_chunks(candidate_spans, probe_fn, schema)
        probe_counts[probe_fn.keywords["length"]] = probes.count()
        return probes

    monkeypatch.setattr(substring_dedup, "map_chunks", spy_map_chunks)
    rows = [(n, generate_text(249, n % 10)) for n in range(80)]
    spans = find_repeated_spans(documents(spark, rows).repartition(8))
    assert collect_sorted_rows(spans, "doc_id", "start", "end") == [
        (n, 0, 249) for n in range(10, 80)
    ]
    assert probe_counts[50] < 80 * 200 / 3
