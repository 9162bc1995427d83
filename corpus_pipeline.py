"""Five-stage pipeline that turns a raw corpus into packed training sequences.

Each stage takes a session, the previous stage's output, and the data directory. All but the last preserve
the input columns, regardless of their names. Every stage treats null text as empty, processes text without
truncation, allows null ids and sources, and returns empty output for empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from almanark.llm import exact_dedup, mixing, quality, queries, simhash
from almanark.llm.documents import read_documents
from almanark.sources.scratch import materialize


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the labels in ``sf_dir`` and drop documents scoring below 0.7.

    Documents with identical text are kept or dropped together.
    """
    return quality.keep_good(
        docs, quality.train_quality_model(docs, queries.training_labels(spark, sf_dir))
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by exact text, keeping the row with the largest id. Only one row is kept on a tie."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping only the row with the smallest id in each cluster.

    Documents are linked when their SimHashes over 3-word shingles are within Hamming distance 3.
    """
    return simhash.drop_near_duplicates(docs, shingle_words=3, radius=3)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources with weights cycling through 1, 2, 3. Each row appears 0 to 3 times and keeps its id."""
    return mixing.mix_sources(docs, mixing.cycling_weights(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences, placing repeated rows independently. Return one row per chunk."""
    return queries.layout_of(docs)


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output to scratch storage."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
