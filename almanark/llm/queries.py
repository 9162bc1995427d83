"""Predefined corpus jobs. Each takes a session and a directory with ``documents`` and ``labels`` Parquet tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count_if,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from almanark.llm import (
    exact_dedup,
    mixing,
    packing,
    quality,
    secret_scan,
    sharding,
    simhash,
    substring_dedup,
)
from almanark.llm.documents import (
    doc_id,
    read_documents,
    read_labels,
    row_key,
    text_bytes,
)
from almanark.llm.tokenizer import ByteTokenizer

N_SHARDS = 24

# Size of a document's id, which counts towards its size in a shard along with the text.
_ID_BYTES = 8


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret count per base rule, a digest of those spans, and the spans for all rules.

    Spans are formatted as ``kind:start:end`` and comma-separated, sorted by start offset and then rule order.
    Rows with a null or duplicate id each get the spans of their own text.
    """
    docs = read_documents(spark, data_dir)
    base_kinds = [rule.kind for rule in secret_scan.BASE_RULES]
    rule_order = array_position(
        lit([rule.kind for rule in secret_scan.DEFAULT_RULES]), col("kind")
    )
    span = struct(
        "start", rule_order, concat_ws(":", "kind", "start", "end").alias("written")
    )

    def concat_spans(spans: Column) -> Column:
        return array_join(sort_array(collect_list(spans))["written"], ",")

    findings = (
        secret_scan.secrets_by_row(docs)
        .groupBy("key")
        .agg(
            *(count_if(col("kind") == kind).alias(kind) for kind in base_kinds),
            concat_spans(when(col("kind").isin(base_kinds), span)).alias("base"),
            concat_spans(span).alias("spans"),
        )
    )
    return (
        docs.select(row_key().alias("key"))
        .join(findings, "key", "left")
        .select(
            "key.doc_id",
            *(zeroifnull(kind).alias(f"n_{kind}") for kind in base_kinds),
            sha2(coalesce("base", lit("")), 256).alias("base_sha256"),
            coalesce("spans", lit("")).alias("spans"),
        )
    )


def exact_copy_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return, for each document, the retained row and size of its exact-duplicate group, and its text's SHA-256."""
    return exact_dedup.find_exact_duplicates(
        read_documents(spark, data_dir)
    ).withColumnRenamed("digest", "text_sha256")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, predicted class, and whether its label was held out from training."""
    docs = read_documents(spark, data_dir)
    scores = quality.score_documents(
        docs, quality.train_quality_model(docs, training_labels(spark, data_dir))
    )
    predicted = (col("score") >= quality.DEFAULT_THRESHOLD).cast("int")
    return scores.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count in a corpus-sized mix, with source weights cycling 1, 2, 3."""
    docs = read_documents(spark, data_dir)
    plan = mixing.plan_mix(docs, mixing.cycling_weights(docs))
    sampled_words = (col("size") * col("copies")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def repeated_passage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's total and removed word counts, and a digest of the remaining text.

    Passages of 50 or more words are removed if they also occur in an earlier document.
    """
    cleaned = substring_dedup.remove_repeated_spans(read_documents(spark, data_dir))
    return cleaned.select(
        "doc_id", "n_words", "n_removed", sha2("kept_text", 256).alias("kept_sha256")
    )


def packing_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the packed 1,024-token sequences and a checksum of its token ids."""
    return layout_of(read_documents(spark, data_dir))


def shard_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of 24 shards, co-locating exact duplicates.

    ``law`` is the balancing criterion, always ``rows``. ``grown_shard`` is null because adding a shard
    requires a full reshard.
    """
    docs = read_documents(spark, data_dir)
    links = (
        exact_dedup.find_exact_duplicates(docs)
        .filter("NOT kept")
        .select("doc_id", col("keep_id").alias("other_id"))
    )
    size = length(text_bytes()).cast("bigint") + _ID_BYTES
    doc_stats = docs.select(
        doc_id(), size.alias("size"), crc32(text_bytes()).alias("text_crc32")
    )
    sharded_docs = sharding.assign_shards(doc_stats, links, N_SHARDS)
    balance_criterion = lit("rows").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return sharded_docs.select(
        *doc_stats.columns, balance_criterion, "shard", "slot", grown_shard
    )


def near_copy_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the smallest id in its connected component (Hamming distance <= 3)."""
    groups = simhash.find_near_duplicates(read_documents(spark, data_dir))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training split of the labels. A fixed quarter is held out to evaluate the classifier."""
    return read_labels(spark, data_dir).filter(~_is_held_out())


def layout_of(docs: DataFrame) -> DataFrame:
    """Tokenize, split and pack documents, replacing each piece's token ids with their CRC-32."""
    pieces = packing.tokenize_and_split(docs, ByteTokenizer())
    return packing.pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def _is_held_out() -> Column:
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
