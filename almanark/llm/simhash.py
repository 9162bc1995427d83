"""Near-duplicate detection using SimHash fingerprints (Charikar, 2002) and exact, tiled Hamming distance search.

Distinct fingerprints are grouped into tiles by popcount. Tiles are compared using XOR and bit count. Tile pairs
whose popcounts differ by more than the radius can't contain a match and are skipped.

On its own, this is quadratic in corpus size. However, two matching fingerprints agree in at least k of
radius + k bit bands, so a large corpus is first bucketed into cells by every combination of k bands, and tiles
are compared only within a cell (Manku, Jain and Das Sarma, 2007). No match is missed, and cell size stays stable.

A text that is null or has no words gets fingerprint zero and is matched normally. Every row gets a result,
including duplicates and rows with a null id. A group is labelled with its smallest id, or null if it has none.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import combinations, islice, repeat

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_count,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    lit,
    min_by,
    sequence,
    struct,
    xxhash64,
)

from almanark.llm.batches import flat_map, map_chunks
from almanark.llm.documents import row_key, replicate_documents, text_bytes
from almanark.llm.prefix_sums import with_rank
from almanark.operators.components import connected_components
from almanark.operators.joins import join_salted
from almanark.session import register_module_by_value
from almanark.sources.scratch import materialize

register_module_by_value(__name__)

SHINGLE_WORDS = 3
RADIUS = 3

# Maximum number of fingerprints per tile, and target number per cell.
TILE_SIZE = 2_048
CELL_SIZE = 32_768

_HASH_SEED = 42
_SHINGLE_BATCH_SIZE = 65_535
_ROW_BATCH_SIZE = 32


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute a signed 64-bit SimHash from the bits set in more than half of the text's XXH64 shingle hashes.

    ASCII letters are lowercased. A text with fewer than ``shingle_words`` words is treated as one shingle.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            )
        ),
    )
    hashes = map(xxhash.xxh64_digest, shingles, repeat(_HASH_SEED))
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    while batch := b"".join(islice(hashes, _SHINGLE_BATCH_SIZE)):
        bit_counts += (
            np.unpackbits(np.frombuffer(batch, np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        n_shingles += len(batch) // 8
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles).tobytes(), signed=True
    )


def cell_masks(
    n_fingerprints: int, radius: int = RADIUS, cell_size: int = CELL_SIZE
) -> list[int]:
    """Choose the lowest-cost bit masks such that any two fingerprints within the radius agree under at least one.

    A small corpus gets the zero mask and therefore a single cell. Single bands are used until they no longer
    yield enough cells, at a few billion fingerprints; beyond that, pairs or triples of narrower bands are used.
    """
    target_bits = math.ceil(math.log2(max(n_fingerprints / cell_size, 1)))
    mask_sets = [[0]]
    for bands_per_mask in (1, 2, 3):
        width = 64 // (radius + bands_per_mask)
        band_mask = 2 ** min(math.ceil(target_bits / bands_per_mask), width) - 1
        bands = [band_mask << band * width for band in range(radius + bands_per_mask)]
        mask_sets.append(list(map(sum, combinations(bands, bands_per_mask))))
    return min(
        mask_sets,
        key=lambda masks: len(masks) / 2 ** min(masks[0].bit_count(), target_bits),
    )


def link_fingerprints(
    fingerprints: DataFrame,
    radius: int = RADIUS,
    tile_size: int = TILE_SIZE,
    cell_size: int = CELL_SIZE,
) -> DataFrame:
    """Return edges (``node``, ``other``) with the same connected components as all pairs within the radius.

    The input must be a materialized column of distinct ``fingerprint`` values. Each task reduces its edges to
    a spanning forest, so a dense cluster yields about one edge per member rather than one per pair.
    """
    members = fingerprints.select(
        "fingerprint",
        explode(_cell_ids(cell_masks(fingerprints.count(), radius, cell_size))).alias(
            "cell"
        ),
        bit_count("fingerprint").alias("population"),
    )
    ranked = with_rank(members, ["cell", "population"], ["fingerprint"], "rank")
    tile = struct("population", floor(col("rank") / tile_size).alias("number")).alias(
        "tile"
    )
    tiles = materialize(
        ranked.groupBy("cell", tile).agg(collect_list("fingerprint").alias("members"))
    )

    candidate_popcounts = explode(
        sequence("tile.population", col("tile.population") + radius)
    )
    candidate_tiles = tiles.select(
        "cell", "tile.population", col("tile").alias("partner")
    )
    pairs = (
        tiles.withColumn("population", candidate_popcounts)
        .join(candidate_tiles, ["cell", "population"])
        .filter(col("tile") <= col("partner"))
        .join(tiles.toDF("cell", "partner", "others"), ["cell", "partner"])
        .select("members", "others")
    )
    return map_chunks(
        pairs, partial(_compare_tiles, radius=radius), "node bigint, other bigint"
    )


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (the smallest id in its component)."""
    rows, groups = _group_near_duplicates(docs, shingle_words, radius)
    labelled = join_salted(rows, groups, ["fingerprint"], ["key"])
    return labelled.select(
        "key.doc_id", "fingerprint", col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS
) -> DataFrame:
    """Keep exactly one full row per near-duplicate group, choosing the smallest id and breaking ties by text hash."""
    rows, groups = _group_near_duplicates(docs, shingle_words, radius)
    canonical_keys = groups.select(
        col("first").alias("key"), lit(1).alias("copies")
    ).distinct()
    decisions = (
        rows.groupBy("key")
        .agg(count("*").alias("n_rows"))
        .join(canonical_keys, "key", "left")
    )
    return replicate_documents(docs, row_key(), decisions.fillna({"copies": 0}))


def _group_near_duplicates(
    docs: DataFrame, shingle_words: int, radius: int
) -> tuple[DataFrame, DataFrame]:
    """Return each row's ``key`` and ``fingerprint``, and each fingerprint's canonical group key (``first``)."""

    def compute_fingerprint(key: dict, text: bytes) -> Iterator[tuple]:
        yield key, simhash(text, shingle_words)

    schema = "key struct<doc_id bigint, content bigint>, fingerprint bigint"
    rows = materialize(
        flat_map(docs.select(row_key(), text_bytes()), compute_fingerprint, schema)
    )
    fingerprints = materialize(
        rows.groupBy("fingerprint").agg(_min_key("key").alias("own"))
    )

    edges = materialize(link_fingerprints(fingerprints.select("fingerprint"), radius))
    nodes = edges.select(explode(array("node", "other")).alias("node")).distinct()
    components = connected_components(nodes, edges).withColumnRenamed(
        "node", "fingerprint"
    )
    members = materialize(components.join(fingerprints, "fingerprint"))
    canonical_keys = members.groupBy("component").agg(_min_key("own").alias("first"))
    labelled = join_salted(
        members, canonical_keys, ["component"], ["fingerprint"]
    ).select("fingerprint", "first")
    groups = fingerprints.join(labelled, "fingerprint", "left")
    return rows, groups.select("fingerprint", coalesce("first", "own").alias("first"))


def _min_key(key: str) -> Column:
    return min_by(key, struct(col(key)["doc_id"].isNull(), key))


def _cell_ids(masks: list[int]) -> Column:
    """Return a fingerprint's cell id under each mask. Hash collisions between cells only add comparisons."""
    signed_masks = np.array(masks, np.uint64).view(np.int64).tolist()
    return array(
        *(
            xxhash64(lit(mask), col("fingerprint").bitwiseAND(mask))
            for mask in signed_masks
        )
    )


def _compare_tiles(pairs: list[tuple], radius: int) -> list[np.ndarray]:
    forests = []
    for left_tile, right_tile in pairs:
        left, right = (
            np.array(tile, np.int64).view(np.uint64) for tile in (left_tile, right_tile)
        )
        edges = [np.empty((2, 0), np.uint64)]
        for start in range(0, len(left), _ROW_BATCH_SIZE):
            distances = np.bitwise_count(
                left[start : start + _ROW_BATCH_SIZE, None] ^ right
            )
            if distances.min() <= radius:
                rows, columns = np.nonzero(distances <= radius)
                edges.append(np.stack([left[start + rows], right[columns]]))
        forests.append(_spanning_forest(np.hstack(edges)))
    return list(_spanning_forest(np.hstack(forests)).view(np.int64))


def _spanning_forest(edges: np.ndarray) -> np.ndarray:
    """Return edges from each node to the smallest node in its component. Input and output both have two rows."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    roots = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
        endpoints = roots[endpoints]
    return np.stack([nodes, nodes[roots]])[:, nodes != nodes[roots]]
