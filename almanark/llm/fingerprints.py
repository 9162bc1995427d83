"""Fixed-size document fingerprints for computing paragraph-level diffs between versions.

A fingerprint is an invertible sketch of a text's paragraphs (its non-blank lines). Subtracting two sketches
cancels any number of shared paragraphs, and peeling decodes the digests of the rest. If the diff is too
large to decode, both versions are sketched again with more cells.

``likeness`` is the Dice similarity of the two versions' paragraphs, counting duplicates and ignoring order.
Null, empty and blank texts have no paragraphs, and their similarity to each other is 1.
"""

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import max_by, xxhash64

from almanark.llm.batches import flat_map
from almanark.llm.documents import broadcast_if_small, doc_id, text_bytes
from almanark.llm.paragraph_sketch import Sketch, paragraph_digests
from almanark.operators.joins import union_all
from almanark.session import register_module_by_value
from almanark.sources.scratch import materialize

register_module_by_value(__name__)

# Takes 384 bytes and is usually enough to decode a dozen differing paragraphs.
DEFAULT_CELLS = 24

_GROWTH_FACTOR = 4
_DIFF_SCHEMA = (
    "removed array<bigint>, added array<bigint>, likeness double, n_cells int"
)


def fingerprint_documents(docs: DataFrame, n_cells: int = DEFAULT_CELLS) -> DataFrame:
    """Return ``doc_id`` and a Base64 ``fingerprint`` for every row, including duplicates and null ids."""

    def fingerprint_row(identifier: int | None, text: bytes) -> Iterator[tuple]:
        yield identifier, Sketch.of(paragraph_digests(text), n_cells).to_text()

    return flat_map(
        docs.select(doc_id(), text_bytes()),
        fingerprint_row,
        "doc_id bigint, fingerprint string",
    )


def compare_versions(
    docs: DataFrame,
    version_cols: Sequence[str],
    keep_cols: Sequence[str] = ("doc_id",),
    n_cells: int = DEFAULT_CELLS,
) -> DataFrame:
    """Compare each row's ``text`` with the alternative versions in ``version_cols``.

    For every row, including duplicates, return ``keep_cols``, the text's ``fingerprint``, and one struct per
    version column. The struct holds that version's ``fingerprint``, the digests of its ``removed`` and ``added``
    paragraphs, the similarity from 0 to 1 (``likeness``), and the ``n_cells`` at which decoding succeeded.
    """

    def compare_row(*values: object) -> Iterator[tuple]:
        base_digests, *version_digests = map(
            paragraph_digests, values[len(keep_cols) :]
        )
        base_sketch = Sketch.of(base_digests, n_cells)
        results = []
        for digests in version_digests:
            version_sketch = Sketch.of(digests, n_cells)
            cell_count = n_cells
            diff = _diff_sketches(base_sketch, version_sketch)
            while diff is None:
                cell_count *= _GROWTH_FACTOR
                diff = _diff_sketches(
                    Sketch.of(base_digests, cell_count), Sketch.of(digests, cell_count)
                )
            results.append((version_sketch.to_text(), *diff))
        yield *values[: len(keep_cols)], base_sketch.to_text(), *results

    passthrough_fields = [
        f"`{name}` {dtype}" for name, dtype in docs.select(*keep_cols).dtypes
    ]
    version_fields = [
        f"`{name}` struct<fingerprint string, {_DIFF_SCHEMA}>" for name in version_cols
    ]
    texts = docs.select(*keep_cols, *map(text_bytes, ["text", *version_cols]))
    return flat_map(
        texts,
        compare_row,
        ", ".join([*passthrough_fields, "fingerprint string", *version_fields]),
    )


def compare_snapshots(
    old: DataFrame, new: DataFrame, n_cells: int = DEFAULT_CELLS
) -> DataFrame:
    """Diff two corpus snapshots, returning ``removed``, ``added`` and ``likeness`` per ``doc_id``.

    Only fingerprints are joined, and only documents whose diff fails to decode are retried with more cells.
    A document missing from a snapshot is treated as empty. Rows with a null id can't be matched and are dropped.
    Rows that share an id are deduplicated by keeping the one with the largest text hash.
    """
    results = []
    old_pending, new_pending = old, new
    while True:
        pairs = _deduplicated_sketches(old_pending, n_cells).join(
            _deduplicated_sketches(new_pending, n_cells), "doc_id", "full"
        )
        pairs = pairs.toDF("doc_id", "old", "new").fillna(
            Sketch.of([], n_cells).to_text()
        )
        diffs = materialize(
            flat_map(pairs, _compare_fingerprints, f"doc_id bigint, {_DIFF_SCHEMA}")
        )
        results.append(diffs.filter("likeness IS NOT NULL"))
        failed = diffs.filter("likeness IS NULL").select("doc_id")
        if not (n_failed := failed.count()):
            return union_all(results)
        old_pending, new_pending = (
            docs.join(broadcast_if_small(failed, n_failed), "doc_id", "semi")
            for docs in (old, new)
        )
        n_cells *= _GROWTH_FACTOR


def _deduplicated_sketches(docs: DataFrame, n_cells: int) -> DataFrame:
    valid_docs = docs.filter("doc_id IS NOT NULL").select(
        doc_id(), "text", xxhash64("text").alias("content")
    )
    sketches = compare_versions(valid_docs, [], ["doc_id", "content"], n_cells)
    return sketches.groupBy("doc_id").agg(max_by("fingerprint", "content"))


def _compare_fingerprints(identifier: int, old: str, new: str) -> Iterator[tuple]:
    yield identifier, *(
        _diff_sketches(Sketch.from_text(old), Sketch.from_text(new)) or [None] * 4
    )


def _diff_sketches(old: Sketch, new: Sketch) -> tuple | None:
    """Return a tuple matching ``_DIFF_SCHEMA``, or None if the sketches are too small to decode the diff."""
    if (decoded := (old - new).peel()) is None:
        return None
    removed, added = decoded
    return (
        removed,
        added,
        1 - (len(removed) + len(added)) / max(old.size() + new.size(), 1),
        len(old.counts),
    )
