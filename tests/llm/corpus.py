"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import lit

SCHEMA = pa.schema({"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()})

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "key row size content digest rank copies count score label fingerprint block bit start end kind target "
    "weight length ids piece node words spans n_rows _salt _section a.b"
).split()


def generate_text(n_words, seed):
    """Generate sentences of random words. Different seeds share vocabulary but no passages."""
    rng = random.Random(seed)
    syllables = "ka lo mi ren tu sa vel or ni da ès ün".split()
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n_words)
    ]
    return " ".join(
        word + rng.choices(["", ",", ".", ".\n"], [20, 2, 1, 1])[0] for word in words
    )


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_edge_case_rows():
    """Return rows with nulls in each column, empty, blank and long texts, extreme IDs, and duplicate IDs and rows."""
    return [
        (9001, None, "web"),
        (9002, "", "web"),
        (9003, " \t\r\n\x0b\x0c", None),
        (9004, "One", None),
        (9005, "ÉCOLE d’été \U00010330\x1f İ Σ\x00 漢字、かな。", "books"),
        (9006, generate_text(40_000, "long"), "books"),
        (9007, generate_text(70, "repeated"), "web"),
        (9007, generate_text(70, "repeated"), "web"),
        (9008, generate_text(70, "shared id"), "web"),
        (9008, generate_text(70, "repeated"), "news"),
        (None, generate_text(60, "no id"), "web"),
        (None, None, None),
        (-(2**63), generate_text(55, "least"), "web"),
        (2**63 - 1, generate_text(55, "least"), "web"),
    ]


def table(rows):
    padded_rows = [(*row, "web")[:3] for row in rows]
    return pa.Table.from_pylist(
        [dict(zip(SCHEMA.names, row)) for row in padded_rows], SCHEMA
    )


def documents(spark, rows):
    """Create a DataFrame from (doc_id, text[, source]) rows, with extra columns to expose name collisions."""
    extra_columns = {
        name: lit(None).cast("int") if name == "size" else lit(name)
        for name in CONFLICTING_COLUMNS
    }
    return spark.createDataFrame(table(rows)).coalesce(2).withColumns(extra_columns)


def write_corpus(data_dir, rows, labels=()):
    pq.write_table(table(rows), data_dir / "documents.parquet")
    doc_ids, qualities = zip(*labels) if labels else ((), ())
    labels_table = pa.table(
        {
            "doc_id": pa.array(doc_ids, pa.int64()),
            "quality": pa.array(qualities, pa.int32()),
        }
    )
    pq.write_table(labels_table, data_dir / "labels.parquet")
    return str(data_dir)


def read_corpus_rows(data_dir):
    docs_table = pq.read_table(f"{data_dir}/documents.parquet", columns=SCHEMA.names)
    return [tuple(row.values()) for row in docs_table.to_pylist()]


def sort_rows(rows):
    """Sort expected rows in the same order as ``collect_sorted_rows``."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
