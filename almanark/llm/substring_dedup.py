"""Deduplicate substrings across documents by matching word windows of doubling length.

A word is removed if it lies in a window of ``window`` words that also occurs in a document with a smaller id.
Every sub-window of such a window is also duplicated, so short windows are compared first, and only the text
around the matches is rechecked at twice the length: 13, 25 and then 50 words by default. The search stops
when no candidates remain or the full length is reached.

Intermediate levels need only one short window per full window, provided identical full windows select the same
one. They use the minimizer (the smallest hash), which adjacent windows usually share, so they shuffle about one
row per twenty words with no false negatives. The final level compares every window using a 96-bit hash. Similar
candidates are co-located first, so most of their windows are resolved locally without a shuffle.

Null, empty and short texts have no words removed. Repeats within the same id are ignored, so duplicate rows don't
remove each other's text. Rows with a null id have no ordering relative to other rows and are never matched.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count_if,
    lit,
    sort_array,
    when,
)

from almanark.llm.batches import flat_map, map_chunks
from almanark.llm.documents import join_decisions, row_key, text_bytes
from almanark.llm.hashing import window_hashes, word_hashes
from almanark.session import register_module_by_value
from almanark.sources.scratch import materialize

register_module_by_value(__name__)

DEFAULT_WINDOW = 50

# A segment (stretch) is a run of words in document (doc_id, content), starting at word offset `origin`. Its `anchor`
# is its smallest matched hash, which is usually the same for all copies of a passage.
_STRETCH = ["doc_id", "content", "origin"]
_STRETCHES = "doc_id bigint, content bigint, origin int, words binary, anchor bigint"
_PROBES = (
    "doc_id bigint, content bigint, origin int, has_earlier boolean, has_later boolean, "
    "n_covered int, start int, hash bigint, check int"
)


def find_repeated_spans(
    docs: DataFrame, window: int = DEFAULT_WINDOW, doublings: int = 2
) -> DataFrame:
    """Return the maximal spans to remove: ``doc_id``, ``start`` and ``end`` (zero-based word offsets, end exclusive).

    ``content`` is a hash of the text that distinguishes rows with the same id.
    """
    lengths = sorted({-(-window // 2**halvings) for halvings in range(doublings + 1)})
    segments = _documents_as_segments(docs).filter("doc_id IS NOT NULL")
    for length in lengths:
        if length == lengths[0]:
            # Materialize because a task retry may reorder the input rows and so change the chunks.
            probes = materialize(_build_probes(segments, length, window))
        else:
            probes = _build_probes(
                _partition_by_anchor(segments) if length == window else segments,
                length,
                window,
            )
        spans = materialize(
            _merge_overlaps(
                _find_shared_spans(probes, later_only=length == window), window
            )
        )
        if length == window or spans.isEmpty():
            break
        segments = materialize(
            flat_map(
                _with_spans(segments, spans, _STRETCH, "inner"),
                _extract_spans,
                _STRETCHES,
            )
        )
    return _merge_overlaps(spans.withColumn("origin", lit(0)), 1).drop(
        "origin", "anchor"
    )


def remove_repeated_spans(docs: DataFrame, window: int = DEFAULT_WINDOW) -> DataFrame:
    """Remove repeated spans and return each row's ``doc_id``, ``n_words``, ``n_removed`` and ``kept_text``.

    ``kept_text`` is the remaining words joined by single spaces.
    """
    marked = _with_spans(
        _documents_as_segments(docs),
        find_repeated_spans(docs, window),
        ["doc_id", "content"],
        "left",
    )
    cleaned = flat_map(
        marked,
        _remove_spans,
        "doc_id bigint, n_words bigint, n_removed bigint, kept_text binary",
    )
    return cleaned.withColumn("kept_text", col("kept_text").cast("string"))


def _documents_as_segments(docs: DataFrame) -> DataFrame:
    keyed = docs.select(row_key().alias("key"), text_bytes().alias("words"))
    return keyed.select("key.*", lit(0).alias("origin"), "words")


def _partition_by_anchor(segments: DataFrame) -> DataFrame:
    """Sort materialized segments by anchor. Range partitioning spreads a skewed anchor across many tasks."""
    sort_keys = ["anchor", *_STRETCH]
    return segments.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)


def _build_probes(segments: DataFrame, length: int, window: int) -> DataFrame:
    probe_fn = partial(_probe_chunk, length=length, window=window)
    return map_chunks(segments.select(*_STRETCH, "words"), probe_fn, _PROBES)


def _find_shared_spans(probes: DataFrame, later_only: bool) -> DataFrame:
    """Return the spans of probes that match another document, which must be an earlier one if ``later_only``.

    A probe that matched an earlier document in its own chunk is already resolved, so its partition key is salted
    with its document id. This limits skew: only one document per chunk sends a common passage to the same task.
    """
    hash_window = Window.partitionBy(
        "hash", "check", when(col("has_earlier"), col("doc_id"))
    )
    is_shared = col("has_earlier") | (col("doc_id") > F.min("doc_id").over(hash_window))
    if not later_only:
        is_shared |= col("has_later") | (
            col("doc_id") < F.max("doc_id").over(hash_window)
        )
    repeated = probes.withColumn("shared", is_shared).filter("shared")
    # Anchors are unused after the final level, so avoid shuffling hashes for its many spans.
    anchor = lit(0) if later_only else col("hash")
    end = col("start") + col("n_covered")
    return repeated.select(*_STRETCH, "start", end.alias("end"), anchor.alias("anchor"))


def _merge_overlaps(spans: DataFrame, window: int) -> DataFrame:
    """Merge spans within a segment, unless that would add a window of ``window`` words that neither contained."""
    segment_window = Window.partitionBy(*_STRETCH).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        segment_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    marked = spans.withColumn(
        "opens", coalesce(col("start") > prev_max_end - window + 1, lit(True))
    )
    run_id = count_if("opens").over(
        segment_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    runs = marked.withColumn("run", run_id).groupBy(*_STRETCH, "run")
    bounds = F.min("start").alias("start"), F.max("end").alias("end")
    return runs.agg(*bounds, F.min("anchor").alias("anchor")).drop("run")


def _with_spans(
    segments: DataFrame, spans: DataFrame, on: list[str], how: str
) -> DataFrame:
    span_lists = spans.groupBy(*on).agg(
        sort_array(collect_list(array(spans.drop(*on).columns))).alias("spans")
    )
    return join_decisions(segments, span_lists, on, how, spans.count()).select(
        *_STRETCH, "words", "spans"
    )


def _probe_chunk(chunk: list[tuple], length: int, window: int) -> list[np.ndarray]:
    """Build the ``_PROBES`` columns for a chunk of segments, merging consecutive locally resolved probes."""
    *keys, texts = zip(*chunk)
    probes = [
        _probe_stretch(word_hashes(text.split()), length, window) for text in texts
    ]
    sizes = [len(probe[0]) for probe in probes]
    if not any(sizes):
        return []
    ids, contents, origins = (np.repeat(np.array(key, np.int64), sizes) for key in keys)
    starts, n_covered, hashes, checks = map(np.concatenate, zip(*probes))

    order = np.argsort(hashes)
    is_new_group = np.append(
        True, (np.diff(hashes[order]) != 0) | (np.diff(checks[order]) != 0)
    )
    group = np.empty(len(order), np.int64)
    group[order] = np.cumsum(is_new_group) - 1
    min_ids, max_ids = (
        op.reduceat(ids[order], np.flatnonzero(is_new_group))[group]
        for op in (np.minimum, np.maximum)
    )

    has_earlier = ids > min_ids
    run_starts = np.flatnonzero(
        (starts == 0) | ~(has_earlier & np.roll(has_earlier, 1))
    )
    n_covered[run_starts] = (
        np.maximum.reduceat(starts + n_covered, run_starts) - starts[run_starts]
    )
    columns = (
        ids,
        contents,
        origins,
        has_earlier,
        ids < max_ids,
        n_covered,
        origins + starts,
        hashes,
        checks,
    )
    return [column[run_starts] for column in columns]


def _probe_stretch(
    words: np.ndarray, length: int, window: int
) -> tuple[np.ndarray, ...]:
    """Return the start, word count and two hashes for each run of full windows that share a minimizer."""
    minimizers = _sliding_min(window_hashes(words, length), window - length + 1).view(
        np.int64
    )
    starts = np.flatnonzero(
        np.append(len(minimizers) > 0, minimizers[1:] != minimizers[:-1])
    )
    n_covered = np.append(starts[1:], len(minimizers)) - starts + (window - 1)
    checks = (
        window_hashes(words, length, family=1)[starts]
        if length == window
        else np.zeros_like(starts)
    )
    return starts, n_covered, minimizers[starts], checks.astype(np.int32)


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    if width == 1:
        return values
    shift = width // 2
    half_mins = _sliding_min(values, width - shift)
    return np.minimum(half_mins[:-shift], half_mins[shift:])


def _extract_spans(
    identifier: int, content: int, origin: int, text: bytes, spans: list[list[int]]
) -> Iterator[tuple]:
    words = text.split()
    for start, end, anchor in spans:
        yield identifier, content, start, b" ".join(
            words[start - origin : end - origin]
        ), anchor


def _remove_spans(
    identifier: int | None, _content: int, _origin: int, text: bytes, spans: list | None
) -> Iterator[tuple]:
    words, kept_words, cursor = text.split(), [], 0
    for start, end in spans or []:
        kept_words += words[cursor:start]
        cursor = end
    kept_words += words[cursor:]
    yield identifier, len(words), len(words) - len(kept_words), b" ".join(kept_words)
