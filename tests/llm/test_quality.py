"""Test the quality classifier on held-out documents. The low-quality documents are synthetic."""

import zlib
from dataclasses import replace

import numpy as np
import pyarrow.parquet as pq
import pytest

from almanark.llm import queries
from almanark.llm.quality import (
    PRIOR,
    QualityModel,
    TrainingConfig,
    keep_good,
    score_documents,
    train_quality_model,
)
from almanark.sources.literals import create_literal_df
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import (
    write_corpus,
    documents,
    sort_rows,
    make_edge_case_rows,
    generate_text,
)

SMALL_TRAINING_CONFIG = TrainingConfig(n_features=2**12, epochs=2, shard_examples=70)
LABELS_SCHEMA = "doc_id long, quality int"


def make_document_text(doc_id):
    words = generate_text(80, doc_id).split()
    low_quality_texts = {
        0: " ".join(f"{word.upper()}???" for word in words),
        1: f"{words[0]} " * 80,
    }
    return low_quality_texts.get(doc_id % 8, " ".join(words))


def train_test_model(spark, config=SMALL_TRAINING_CONFIG, partitions=2):
    labels = [
        *((n, int(n % 8 > 1)) for n in range(200)),
        (None, 0),
        (9001, None),
        (9007, 1),
        (9007, 1),
        (777, 0),
    ]
    docs = documents(
        spark,
        [*((n, make_document_text(n)) for n in range(200)), *make_edge_case_rows()],
    ).repartition(partitions)
    return train_quality_model(
        docs, create_literal_df(spark, labels, LABELS_SCHEMA), config
    )


@pytest.fixture(scope="module")
def model(spark):
    return train_test_model(spark)


def test_classifies_held_out_documents_accurately(spark, sample_data):
    true_labels = dict(
        collect_sorted_rows(
            pq.read_table(f"{sample_data}/labels.parquet"), "doc_id", "quality"
        )
    )
    scored = collect_sorted_rows(queries.quality_scores(spark, sample_data))
    assert all(
        held_out == (zlib.crc32(str(doc_id).encode()) % 4 == 2)
        for doc_id, held_out, *_ in scored
    )
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.7)
        for *_, score, predicted in scored
    )
    for label in (0, 1):
        predictions = [
            predicted
            for doc_id, held_out, _, predicted in scored
            if held_out and true_labels.get(doc_id) == label
        ]
        assert predictions.count(label) >= 0.9 * len(predictions) > 0


def test_training_labels_exclude_held_out_documents(spark, tmp_path):
    train_labels = queries.training_labels(
        spark, write_corpus(tmp_path, [], [(n, 1) for n in range(40)])
    )
    assert collect_sorted_rows(train_labels, "doc_id") == [
        (n,) for n in range(40) if zlib.crc32(str(n).encode()) % 4 != 2
    ]


def test_filters_unseen_documents_by_quality_and_preserves_columns(spark, model):
    docs = documents(spark, [(n, make_document_text(n)) for n in range(1000, 1080)])
    assert collect_sorted_rows(keep_good(docs, model)) == collect_sorted_rows(
        docs.filter("doc_id % 8 > 1")
    )


def test_edge_case_scores_depend_only_on_text(spark, model):
    scores = collect_sorted_rows(
        score_documents(documents(spark, make_edge_case_rows()), model)
    )
    assert scores == sort_rows(
        (doc_id, model.score((text or "").encode()))
        for doc_id, text, _ in make_edge_case_rows()
    )
    assert all(0 <= score <= 1 for _, score in scores)


def test_model_is_sparse_serializable_and_independent_of_partitioning(spark, model):
    assert 0 < np.count_nonzero(model.weights) < len(model.weights) / 2
    assert np.array_equal(
        QualityModel.from_frame(model.to_frame(spark)).weights, model.weights
    )
    assert np.array_equal(train_test_model(spark, partitions=3).weights, model.weights)


def test_first_update_matches_hand_computed_value(spark):
    labels = create_literal_df(spark, [(1, 0), (2, 0)], LABELS_SCHEMA)
    config = replace(
        SMALL_TRAINING_CONFIG,
        max_examples=1,
        epochs=1,
        alpha=1.0,
        beta=1.0,
        l1=0.05,
        l2=0.55,
    )
    # With one empty negative example, the base rate is 0.45, so the gradient is 0.45 and the weight is -0.4 / 2.
    intercept = train_quality_model(
        documents(spark, [(1, ""), (2, None)]), labels, config
    ).weights[0]
    assert intercept == pytest.approx(np.log(0.45 / 0.55) - 0.2)


def test_score_defaults_to_prior_without_training_examples(spark):
    model = train_quality_model(
        documents(spark, make_edge_case_rows()),
        create_literal_df(spark, [], LABELS_SCHEMA),
    )
    assert model.score(b"any text") == pytest.approx(PRIOR)
