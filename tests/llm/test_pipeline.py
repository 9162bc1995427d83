"""Test each stage of the corpus pipeline. The low-quality documents and duplicates are synthetic."""

from collections import Counter

import corpus_pipeline
from almanark.sources.scratch import materialize
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import write_corpus, documents, make_edge_case_rows, generate_text


def test_each_stage_transforms_previous_stage_output(spark, tmp_path, true_ids):
    clean_rows = [(n, generate_text(90, n), "abc"[n % 3]) for n in range(90)]
    low_quality_rows = [
        (n, " ### ".join(generate_text(60, n).upper().split()), "a")
        for n in range(100, 130)
    ]
    duplicate_rows = [
        (200, clean_rows[0][1], "a"),
        (201, clean_rows[1][1].replace(" ", "  "), "a"),
    ]
    rows = [*clean_rows, *low_quality_rows, *duplicate_rows, *make_edge_case_rows()]
    data_dir = write_corpus(
        tmp_path, rows, [(n, int(n < 100)) for n in range(20, 120)] + [(9001, None)]
    )

    docs = documents(spark, rows)
    results = [docs.toArrow()]
    for _, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, data_dir))
        results.append(docs.toArrow())
    *corpora, packed = results
    for before, after in zip(corpora, corpora[1:]):
        assert after.column_names == before.column_names and set(
            collect_sorted_rows(after)
        ) <= set(collect_sorted_rows(before))

    _, filtered, exact_deduped, near_deduped, mixed = (
        Counter(corpus["doc_id"].to_pylist()) for corpus in corpora
    )
    generated_ids = set(range(300))
    assert filtered.keys() & generated_ids == {*range(90), 200, 201} and (
        filtered[9007],
        filtered[9006],
    ) == (2, 1)
    assert exact_deduped.keys() & generated_ids == {*range(1, 90), 200, 201} and (
        exact_deduped[9007],
        exact_deduped[9008],
    ) == (0, 2)
    assert (
        near_deduped.keys() & generated_ids == {*range(1, 90), 200}
        and near_deduped[None] == 1
    )
    assert max(mixed[n] for n in generated_ids) == 3

    token_counts = Counter()
    for doc_id, text in collect_sorted_rows(corpora[-1], "doc_id", "text"):
        token_counts[doc_id] += len(true_ids(text)) + 1
    for doc_id, length in collect_sorted_rows(packed, "doc_id", "length"):
        token_counts[doc_id] -= length
    assert not any(token_counts.values())
    assert (
        len(set(collect_sorted_rows(packed, "sequence_id", "offset")))
        == packed.num_rows
    )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    packed = corpus_pipeline.run(spark, write_corpus(tmp_path, []))
    assert packed.collect() == [] and packed.columns[-2:] == ["sequence_id", "offset"]
