"""Test sequence packing against a best-fit decreasing reference and by round-tripping documents."""

import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from almanark.llm import queries
from almanark.llm.packing import (
    assemble_sequences,
    tokenize_and_split,
    pack_pieces,
    plan_slots,
)
from almanark.sources.scratch import materialize
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import (
    documents,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    read_corpus_rows,
)


def pack_best_fit(lengths, capacity):
    loads = []
    for length in sorted(lengths, reverse=True):
        candidate_bins = [
            index for index, load in enumerate(loads) if load + length <= capacity
        ]
        if candidate_bins:
            loads[max(candidate_bins, key=loads.__getitem__)] += length
        else:
            loads.append(length)
    return sorted(loads)


def generate_expected_pieces(rows, encode, capacity):
    for doc_id, text, *_ in rows:
        token_ids = [*encode(text), 2]
        starts = sorted(
            {0, *range(len(token_ids) % capacity, len(token_ids), capacity)}
        )
        for piece_index, (start, end) in enumerate(
            zip(starts, [*starts[1:], len(token_ids)])
        ):
            yield doc_id, piece_index, start, end - start, np.array(
                token_ids[start:end], "<u4"
            ).tobytes()


def validate_and_get_bin_loads(slots):
    loads = defaultdict(int)
    for sequence_id, offset, length in sorted(slots):
        assert offset == loads[sequence_id]
        loads[sequence_id] += length
    assert list(loads) == list(range(len(loads)))
    return sorted(loads.values())


@given(st.lists(st.integers(1, 20), max_size=80))
def test_plan_from_length_histogram_matches_best_fit(lengths):
    slots = [
        (
            run.first_sequence + index // run.per_sequence,
            run.first_offset + index % run.per_sequence * length,
            length,
        )
        for run in plan_slots(Counter(lengths), 20)
        for index, length in enumerate([run.slot_length] * run.n_pieces)
    ]
    assert validate_and_get_bin_loads(slots) == pack_best_fit(lengths, 20)


def test_plan_stays_small_for_a_trillion_pieces_and_rejects_oversized_pieces():
    assert (
        len(plan_slots({length: 10**9 + length**3 for length in range(1, 1025)}, 1024))
        < 10_000
    )
    with pytest.raises(ValueError, match="1 to 8"):
        plan_slots({9: 1}, 8)


def test_documents_round_trip_through_packed_sequences(spark, tokenizer, true_ids):
    boundary_rows = [(n, " a" * n) for n in (62, 63, 64, 127, 128)]
    rows = [
        *boundary_rows,
        *((n, generate_text(n % 23, n)) for n in range(200, 300)),
        *make_edge_case_rows(),
    ]
    packed = materialize(
        pack_pieces(tokenize_and_split(documents(spark, rows), tokenizer, 64), 64)
    )
    sequences = dict(
        collect_sorted_rows(assemble_sequences(packed), "sequence_id", "ids")
    )
    slots = collect_sorted_rows(
        packed, "doc_id", "piece", "start", "length", "sequence_id", "offset"
    )
    unpacked = [
        (*piece, sequences[sequence_id][4 * offset :][: 4 * piece[-1]])
        for *piece, sequence_id, offset in slots
    ]
    assert sort_rows(unpacked) == sort_rows(
        generate_expected_pieces(rows, true_ids, 64)
    )
    assert (
        max(
            validate_and_get_bin_loads(
                collect_sorted_rows(packed, "sequence_id", "offset", "length")
            )
        )
        == 64
    )


def test_sample_layout_matches_best_fit(spark, sample_data, true_ids):
    layout = queries.packing_layout(spark, sample_data).toArrow()
    expected = [
        (*piece, zlib.crc32(token_bytes))
        for *piece, token_bytes in generate_expected_pieces(
            read_corpus_rows(sample_data), true_ids, 1024
        )
    ]
    assert collect_sorted_rows(
        layout, "doc_id", "piece", "start", "length", "ids_crc32"
    ) == sorted(expected)
    loads = validate_and_get_bin_loads(
        collect_sorted_rows(layout, "sequence_id", "offset", "length")
    )
    assert loads == pack_best_fit([piece[3] for piece in expected], 1024)
