"""Incrementally maintain exact token counts across edits without re-encoding whole documents.

:func:`build_token_trees` returns a table that can be persisted. :func:`apply_edits` applies an edit log to it to
produce the next version, re-encoding only the affected pre-tokens and their neighbours and updating ancestor sums.

Null and empty texts have no tokens. Each row has its own tree, so an edit applies to every row with a matching
id, and rows with a null id are never edited.
"""

from collections.abc import Iterable, Iterator
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from almanark.llm.batches import CHUNK_BYTES, iter_chunks, flat_map
from almanark.llm.documents import doc_id, text_or_empty
from almanark.llm.token_tree import Encode, TokenTree
from almanark.llm.tokenizer import ByteTokenizer
from almanark.operators.joins import union_all
from almanark.session import broadcast_with_modules, register_module_by_value

register_module_by_value(__name__)

TREE_SCHEMA = (
    "doc_id bigint, text string, char_sums array<int>, token_sums array<int>, "
    "n_tokens bigint, n_tokens_before bigint, n_edits bigint, encoded_chars bigint"
)


def build_token_trees(docs: DataFrame, tokenizer: ByteTokenizer) -> DataFrame:
    """Return each document's ``text``, segment tree and ``n_tokens``.

    ``n_tokens_before``, ``n_edits`` and ``encoded_chars`` are metrics for the most recent update.
    """
    tokenizer_bc = broadcast_with_modules(docs.sparkSession, tokenizer)

    def build_tree(document_id: int | None, text: str) -> Iterator[tuple]:
        tree = TokenTree.of(text, tokenizer_bc.value.encode)
        yield document_id, text, tree.chars, tree.tokens, tree.n_tokens, 0, 0, len(text)

    return flat_map(
        docs.select(doc_id(), make_valid_utf8(text_or_empty())), build_tree, TREE_SCHEMA
    )


def apply_edits(
    trees: DataFrame, edits: DataFrame, tokenizer: ByteTokenizer
) -> DataFrame:
    """Apply edits (``doc_id``, ``step``, ``start``, ``n_deleted``, ``inserted``) and return all trees.

    A document's edits are applied sequentially by ascending ``step``, with ties broken by the other columns.
    Duplicate edits are each applied. Offsets are zero-based code points, clamped to the current text. Null
    numbers default to 0 and null insertions to the empty string. Edits to unknown documents are ignored.
    Edits are streamed, so there is no limit on the number per document.
    """
    tokenizer_bc = broadcast_with_modules(trees.sparkSession, tokenizer)
    arrow_schema = to_arrow_schema(StructType.fromDDL(TREE_SCHEMA))
    edit = struct(
        zeroifnull(col("step").cast("bigint")).alias("step"),
        *(
            greatest(col(name).cast("bigint"), lit(0)).alias(name)
            for name in ("start", "n_deleted")
        ),
        make_valid_utf8(text_or_empty("inserted")).alias("inserted"),
    )
    tree_rows = trees.select(
        "doc_id", struct("text", "char_sums", "token_sums").alias("tree")
    )
    merged = union_all(
        [
            tree_rows,
            edits.where("doc_id IS NOT NULL").select(doc_id(), edit.alias("edit")),
        ]
    )

    def edit_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffer_size = [], 0
        for document_id, rows in groupby(
            chain.from_iterable(iter_chunks(batches)), itemgetter(0)
        ):
            for result in _edit_document(document_id, rows, tokenizer_bc.value.encode):
                if buffer_size > CHUNK_BYTES:
                    yield pa.record_batch(list(zip(*buffer)), schema=arrow_schema)
                    buffer, buffer_size = [], 0
                buffer.append(result)
                buffer_size += len(result[1]) + 64
        if buffer:
            yield pa.record_batch(list(zip(*buffer)), schema=arrow_schema)

    partition_key = coalesce("doc_id", xxhash64("tree.text"))
    return (
        merged.repartition(partition_key)
        .sortWithinPartitions("doc_id", "edit")
        .mapInArrow(edit_partition, TREE_SCHEMA)
    )


def _edit_document(
    document_id: int | None, rows: Iterable[tuple], encode: Encode
) -> Iterator[tuple]:
    """Yield the updated rows for one document id. ``rows`` must list its trees before its edits."""
    trees = []
    tokens_before = []
    encoded_chars = []
    n_edits = 0
    for _, tree_fields, edit in rows:
        if edit is not None:
            n_edits += 1
            for index, tree in enumerate(trees):
                start = min(edit["start"], len(tree.text))
                end = min(start + edit["n_deleted"], len(tree.text))
                encoded_chars[index] += tree.replace(
                    start, end, edit["inserted"], encode
                )
            continue
        tree = TokenTree(*tree_fields.values())
        if document_id is None:
            yield None, tree.text, tree.chars, tree.tokens, tree.n_tokens, tree.n_tokens, 0, 0
        else:
            trees.append(tree)
            tokens_before.append(tree.n_tokens)
            encoded_chars.append(0)
    for tree, n_before, n_encoded in zip(trees, tokens_before, encoded_chars):
        yield document_id, tree.text, tree.chars, tree.tokens, tree.n_tokens, n_before, n_edits, n_encoded
