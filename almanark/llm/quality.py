"""A quality classifier: logistic regression over hashed word n-grams, trained with FTRL-Proximal.

The update rule follows McMahan et al. (2013). Training runs on shards of the examples in parallel, and optimizer
states are averaged after every epoch. Scoring is a sparse dot product with the broadcast weights.

Scores depend only on the text. A null or empty text has no features and is scored by the intercept alone.
With no training examples, every text scores ``PRIOR``. Every row is scored, including duplicates and null ids.
"""

import math
import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    col,
    count,
    lit,
    pmod,
    xxhash64,
    zeroifnull,
)

from almanark.llm.batches import flat_map
from almanark.llm.documents import broadcast_if_small, doc_id, text_bytes
from almanark.llm.hashing import window_hashes, word_hashes
from almanark.session import broadcast_with_modules, register_module_by_value
from almanark.sources.scratch import materialize

register_module_by_value(__name__)

DEFAULT_THRESHOLD = 0.7

# Prior probability that a document is good.
PRIOR = 0.9

_INTERCEPT_INDEX = 0
_REPEATED_WORD_INDEX = 1

# Word shape features preserve punctuation and collapse each run of letters or digits to a, A or 0.
_SHAPES = bytes.maketrans(
    (string.ascii_lowercase + string.ascii_uppercase + string.digits).encode()
    + bytes(range(128, 256)),
    b"a" * 26 + b"A" * 26 + b"0" * 10 + b"a" * 128,
)


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. At most ``max_examples`` labelled documents are used, sampled by a hash of the id.

    ``alpha`` and ``beta`` control the per-feature learning rate; ``l1`` and ``l2`` control regularization.
    """

    max_examples: int = 20_000
    n_features: int = 2**18
    max_gram: int = 2
    epochs: int = 3
    shard_examples: int = 1_250
    alpha: float = 5.0
    beta: float = 0.5
    l1: float = 0.1
    l2: float = 0.01


@dataclass(frozen=True)
class QualityModel:
    """Logistic regression weights for hashed n-grams of up to ``max_gram`` words, with the intercept at index 0."""

    weights: np.ndarray
    max_gram: int

    def score(self, text: bytes) -> float:
        indices, values = featurise(text, len(self.weights), self.max_gram)
        return _sigmoid(self.weights[indices] @ values)

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Serialize the model to a single-row DataFrame for storage."""
        return spark.createDataFrame(
            pa.table({"weights": [self.weights], "max_gram": [self.max_gram]})
        )

    @classmethod
    def from_frame(cls, model_df: DataFrame) -> "QualityModel":
        row = model_df.first()
        return cls(np.array(row.weights), row.max_gram)


def featurise(
    text: bytes, n_features: int, max_gram: int
) -> tuple[np.ndarray, np.ndarray]:
    """Build a sparse feature vector: the intercept and the square root of each hashed n-gram's relative frequency.

    N-grams are extracted from both lowercased words and word shapes. A word that repeats the previous word
    gets a dedicated shape. Shape features help the model generalize to unseen words.
    """
    words = word_hashes(text.lower().split())
    char_classes = np.frombuffer(b" " + text.translate(_SHAPES), np.uint8)
    shapes = ~word_hashes(
        char_classes[1:][char_classes[1:] != char_classes[:-1]].tobytes().split()
    )
    shapes[1:][words[1:] == words[:-1]] = _REPEATED_WORD_INDEX
    ngrams = np.concatenate(
        [
            window_hashes(hashes, n)
            for hashes in (words, shapes)
            for n in range(1, max_gram + 1)
        ]
    )
    indices, counts = np.unique(
        (ngrams % (n_features - 1) + 1).astype(np.int32), return_counts=True
    )
    return np.append(indices, np.int32(_INTERCEPT_INDEX)), np.append(
        np.sqrt(counts / max(len(ngrams), 1)), 1.0
    )


def train_quality_model(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> QualityModel:
    """Train a model on the documents whose ``doc_id`` has a ``quality`` of 0 or 1 in ``labels``.

    Other label values, null ids and labels with no matching document are ignored. Multiple labels for an id
    are averaged, and rows with the same id and text are deduplicated.
    """
    examples = materialize(_build_examples(docs, labels, config))
    n_examples, n_positive = examples.agg(
        count("*"), zeroifnull(F.sum("label"))
    ).first()
    base_rate = (n_positive + PRIOR) / (n_examples + 1)
    base_logit = math.log(base_rate / (1 - base_rate))

    n_shards = math.ceil(n_examples / config.shard_examples)
    state = np.zeros((2, config.n_features))
    for _ in range(config.epochs if n_examples else 0):
        state = state + _run_epoch(examples, n_shards, state, base_logit, config)
    weights = _ftrl_weights(*state, config)
    weights[_INTERCEPT_INDEX] += base_logit
    return QualityModel(weights, config.max_gram)


def score_documents(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return each row's ``doc_id`` and ``score``, the predicted probability that the document is good."""
    return docs.select(doc_id(), _score_column(docs.sparkSession, model).alias("score"))


def keep_good(
    docs: DataFrame, model: QualityModel, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Filter to documents that score at least ``threshold``, preserving all columns."""
    return docs.filter(_score_column(docs.sparkSession, model) >= threshold)


def _score_column(spark: SparkSession, model: QualityModel) -> Column:
    broadcast_model = broadcast_with_modules(spark, model)

    @arrow_udf("double")
    def quality_score(texts: pa.Array) -> pa.Array:
        return pa.array(
            [broadcast_model.value.score(text.as_py()) for text in texts], pa.float64()
        )

    return quality_score(text_bytes())


def _build_examples(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig
) -> DataFrame:
    mean_labels = (
        labels.filter(col("quality").isin(0, 1))
        .groupBy(doc_id())
        .agg(avg("quality").alias("label"))
    )
    matched_labels = mean_labels.join(docs.select(doc_id()), "doc_id", "left_semi")
    sampled_labels = materialize(
        matched_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(config.max_examples)
    )
    texts = docs.select(doc_id(), text_bytes().alias("text"))
    labelled_docs = texts.join(
        broadcast_if_small(sampled_labels, config.max_examples), "doc_id"
    )

    def build_example(row_hash: int, label: float, text: bytes) -> Iterator[tuple]:
        indices, values = featurise(text, config.n_features, config.max_gram)
        yield row_hash, label, indices.tobytes(), values.astype(np.float32).tobytes()

    rows = labelled_docs.select(xxhash64("doc_id", "text"), "label", "text")
    return flat_map(
        rows, build_example, "draw bigint, label double, indices binary, values binary"
    ).distinct()


def _run_epoch(
    examples: DataFrame,
    n_shards: int,
    state: np.ndarray,
    base_logit: float,
    config: TrainingConfig,
) -> np.ndarray:
    """Train on each shard for one epoch starting from ``state``, and return the mean state update."""
    broadcast_state = examples.sparkSession.sparkContext.broadcast(state)

    def train_shard(shard: pa.Table) -> pa.Table:
        grad_sums, sq_grad_sums = local_state = broadcast_state.value.copy()
        for example in shard.sort_by("draw").to_pylist():
            indices = np.frombuffer(example["indices"], np.int32)
            values = np.frombuffer(example["values"], np.float32)
            old_sq_sums = sq_grad_sums[indices]
            weights = _ftrl_weights(grad_sums[indices], old_sq_sums, config)
            gradient = (
                _sigmoid(base_logit + weights @ values) - example["label"]
            ) * values
            sq_grad_sums[indices] = new_sq_sums = old_sq_sums + gradient**2
            grad_sums[indices] += (
                gradient
                - (np.sqrt(new_sq_sums) - np.sqrt(old_sq_sums)) / config.alpha * weights
            )
        delta = local_state - broadcast_state.value
        updated = np.flatnonzero(delta.any(axis=0))
        return pa.table(
            {"feature": updated, "pull": delta[0, updated], "square": delta[1, updated]}
        )

    shards = examples.withColumn("shard", pmod("draw", lit(n_shards))).repartition(
        n_shards, "shard"
    )
    shard_deltas = shards.groupBy("shard").applyInArrow(
        train_shard, "feature bigint, pull double, square double"
    )
    # Sum as decimals so that the model doesn't depend on aggregation order.
    sum_exprs = (
        F.sum(col(name).cast("decimal(18, 10)")).cast("double").alias(name)
        for name in ("pull", "square")
    )
    totals = shard_deltas.groupBy("feature").agg(*sum_exprs).toArrow()
    broadcast_state.destroy()
    total_delta = np.zeros_like(state)
    total_delta[:, totals["feature"].to_numpy()] = (
        totals["pull"].to_numpy(),
        totals["square"].to_numpy(),
    )
    return total_delta / n_shards


def _ftrl_weights(
    grad_sums: np.ndarray, sq_grad_sums: np.ndarray, config: TrainingConfig
) -> np.ndarray:
    """Compute FTRL-Proximal weights from each feature's adjusted gradient sum (z) and squared gradient sum (n)."""
    soft_thresholded = np.sign(grad_sums) * np.maximum(np.abs(grad_sums) - config.l1, 0)
    return -soft_thresholded / (
        (config.beta + np.sqrt(sq_grad_sums)) / config.alpha + config.l2
    )


def _sigmoid(logit: float) -> float:
    return 0.5 + 0.5 * math.tanh(logit / 2)
