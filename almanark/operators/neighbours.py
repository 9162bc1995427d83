"""Nearest-neighbour search for low-dimensional points, without an all-pairs comparison.

Space is partitioned into cells with similar point counts. Each point first searches its own cell, which gives an
upper bound on its neighbour distances; other cells are searched only if they fall within that bound. Points with
identical coordinates share one query, so duplicates add no search cost.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    arrow_udf,
    col,
    collect_list,
    explode,
    flatten,
    lit,
    pmod,
    posexplode,
    row_number,
    sort_array,
    xxhash64,
)

from almanark.operators.kdtree import KdTree, nearest
from almanark.session import register_module_by_value
from almanark.sources.scratch import materialize

register_module_by_value(__name__)

CELL_POINTS = 50_000
_MIN_CELLS = 8

# Cell boundaries are fitted on a sample of at most about two million points.
_MAX_CELLS = 32_768
_SAMPLE_PER_CELL = 64

_NEIGHBOURS_SCHEMA = (
    "point array<double>, distance array<double>, neighbour array<string>"
)
_LOCAL_NEIGHBOURS_SCHEMA = f"{_NEIGHBOURS_SCHEMA}, bound double, visits array<bigint>"


def nearest_neighbours(
    points: DataFrame, k: int, slack: float = 1.0, cell_points: int = CELL_POINTS
) -> DataFrame:
    """Return ``id``, ``rank``, ``neighbour`` and Euclidean ``distance`` for each point's ``k`` nearest neighbours.

    ``points`` has a unique string ``id`` and a ``point`` array. Ties are broken by smallest id. With ``slack`` above
    1 the result is approximate: other cells are searched only within ``bound / slack``, so fewer points are
    reshuffled, and no neighbour is more than ``slack`` times as far as the true ``k``-th neighbour.
    """
    search_k = k + 1  # each point also matches itself
    duplicate_rank = row_number().over(Window.partitionBy("point").orderBy("id"))
    candidates = materialize(
        points.withColumn("turn", duplicate_rank).filter(col("turn") <= search_k)
    )
    tree = _partition_space(candidates, search_k, cell_points)

    @arrow_udf("bigint")
    def cell_of(point: pa.Array) -> pa.Array:
        return pa.array(tree.cell_of(_to_matrix(point)))

    def search_local_cell(cell_table: pa.Table) -> pa.Table:
        queries = cell_table.filter(cell_table["turn"].to_numpy() == 1)
        matches, bounds = _search_cell(
            queries["point"], cell_table, search_k, np.full(len(queries), np.inf)
        )
        rows, cells = tree.cells_within(_to_matrix(queries["point"]), bounds / slack)
        is_remote = cells != cell_table["cell"][0].as_py()
        remote_cells = _to_list_array(
            np.bincount(rows[is_remote], minlength=len(queries)),
            pa.array(cells[is_remote]),
        )
        return matches.append_column("bound", pa.array(bounds)).append_column(
            "visits", remote_cells
        )

    def search_remote_cell(queries: pa.Table, cell_table: pa.Table) -> pa.Table:
        if not len(queries) or not len(cell_table):
            return pa.table({})
        return _search_cell(
            queries["point"], cell_table, search_k, queries["bound"].to_numpy()
        )[0]

    indexed = candidates.withColumn("cell", cell_of("point"))
    local_df = materialize(
        indexed.groupBy("cell").applyInArrow(
            search_local_cell, _LOCAL_NEIGHBOURS_SCHEMA
        )
    )
    probes = local_df.select("point", "bound", explode("visits").alias("cell"))
    remote_df = (
        probes.groupBy("cell")
        .cogroup(indexed.groupBy("cell"))
        .applyInArrow(search_remote_cell, _NEIGHBOURS_SCHEMA)
    )

    all_matches = flatten(collect_list(arrays_zip("distance", "neighbour")))
    by_point = local_df.select(remote_df.columns).union(remote_df).groupBy("point")
    top_matches = materialize(
        by_point.agg(F.slice(sort_array(all_matches), 1, search_k).alias("best"))
    )
    neighbours = F.slice(
        F.filter("best", lambda candidate: candidate["neighbour"] != col("id")), 1, k
    )
    ranked = points.join(top_matches, "point").select(
        "id", posexplode(neighbours).alias("index", "offer")
    )
    return ranked.select(
        "id", (col("index") + 1).alias("rank"), "offer.neighbour", "offer.distance"
    )


def _partition_space(
    candidates: DataFrame, min_points: int, cell_points: int
) -> KdTree:
    """Fit cell boundaries on a bounded sample.

    Exact search is correct for any boundaries. Approximate search depends on them, so sampling is deterministic.
    """
    n_points = candidates.count()
    n_cells = min(max(math.ceil(n_points / cell_points), _MIN_CELLS), _MAX_CELLS)
    sample_modulus = max(n_points // (n_cells * _SAMPLE_PER_CELL), 1)
    sample = (
        candidates.filter(pmod(xxhash64("id"), lit(sample_modulus)) == 0)
        .select("id", "point")
        .toArrow()
    )
    points = _to_matrix(sample.sort_by("id")["point"])
    return KdTree.fit(points, max(len(sample) // n_cells, 4 * min_points), min_points)


def _search_cell(
    queries: pa.ChunkedArray, cell_table: pa.Table, k: int, radii: np.ndarray
) -> tuple[pa.Table, np.ndarray]:
    """Return each query with its nearest neighbours in the cell, and the distance to its ``k``-th neighbour."""
    cell_table = cell_table.sort_by("id")
    distances, indexes = nearest(
        _to_matrix(queries), _to_matrix(cell_table["point"]), k, radii
    )
    is_match = np.isfinite(distances)
    neighbours = cell_table["id"].combine_chunks().take(indexes[is_match])
    matches = {
        "point": queries,
        "distance": _to_list_array(is_match.sum(axis=1), pa.array(distances[is_match])),
        "neighbour": _to_list_array(is_match.sum(axis=1), neighbours),
    }
    return pa.table(matches), distances[:, -1]


def _to_matrix(points: pa.Array | pa.ChunkedArray) -> np.ndarray:
    if not len(points):
        return np.empty((0, 1))
    return pc.list_flatten(points).to_numpy().reshape(len(points), -1)


def _to_list_array(lengths: np.ndarray, values: pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        pa.array(np.append(0, lengths.cumsum()), pa.int32()), values
    )
