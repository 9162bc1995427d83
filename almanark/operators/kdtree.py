"""KD-tree search routines that :mod:`almanark.operators.neighbours` runs on the executors."""

from dataclasses import dataclass

import numpy as np

from almanark.session import register_module_by_value

register_module_by_value(__name__)

_LEAF_SIZE = 128

# Widens the search radius slightly so that floating-point rounding can't exclude a point on the boundary.
_TOLERANCE_FACTOR = 1 + 1e-9


@dataclass(frozen=True)
class KdTree:
    """Partitions space into balanced cells. Node ``n`` has children ``lower[n]`` and ``lower[n] + 1``."""

    axis: np.ndarray
    cut: np.ndarray
    lower: np.ndarray

    @classmethod
    def fit(cls, points: np.ndarray, max_points: int, min_points: int) -> "KdTree":
        """Build a tree, splitting cells larger than ``max_points`` while both children keep ``min_points``."""
        cells, nodes = [points], []
        for subset in cells:
            split = (
                _find_balanced_split(subset, min_points)
                if len(subset) > max_points
                else None
            )
            if split is None:
                nodes.append((0, 0.0, -1))
                continue
            axis, threshold = split
            nodes.append((axis, threshold, len(cells)))
            cells += [
                subset[subset[:, axis] <= threshold],
                subset[subset[:, axis] > threshold],
            ]
        return cls(*map(np.array, zip(*nodes, strict=True)))

    def cells_within(
        self, points: np.ndarray, radii: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return point indexes paired with the cells that may intersect their search radius, ordered by point."""
        rows = np.arange(len(points))
        nodes = np.zeros(len(points), dtype=np.int64)
        while (is_internal := self.lower[nodes] >= 0).any():
            offset = points[rows, self.axis[nodes]] - self.cut[nodes]
            radius = radii[rows] * _TOLERANCE_FACTOR
            go_left = is_internal & (offset <= radius)
            go_right = is_internal & (offset > -radius)
            rows = np.concatenate([rows[~is_internal], rows[go_left], rows[go_right]])
            nodes = np.concatenate(
                [
                    nodes[~is_internal],
                    self.lower[nodes[go_left]],
                    self.lower[nodes[go_right]] + 1,
                ]
            )
        order = np.argsort(rows, kind="stable")
        return rows[order], nodes[order]

    def cell_of(self, points: np.ndarray) -> np.ndarray:
        """Return the cell that contains each point."""
        return self.cells_within(points, np.zeros(len(points)))[1]


def nearest(
    queries: np.ndarray, points: np.ndarray, k: int, radii: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distances and indexes of each query's ``k`` nearest points within its radius.

    Ties are broken by lowest index. Results with fewer than ``k`` neighbours are padded with infinite distances.
    """
    tree = KdTree.fit(points, _LEAF_SIZE, k)
    indexes_by_cell = dict(_group_by_cell(np.arange(len(points)), tree.cell_of(points)))
    distances = np.full((len(queries), k), np.inf)
    indexes = np.zeros((len(queries), k), dtype=np.int64)

    def update_nearest(rows: np.ndarray, cells: np.ndarray) -> None:
        for cell, query_rows in _group_by_cell(rows, cells):
            dists = np.sqrt(
                ((queries[query_rows, None] - points[indexes_by_cell[cell]]) ** 2).sum(
                    axis=2
                )
            )
            candidates = np.hstack(
                [
                    indexes[query_rows],
                    np.broadcast_to(indexes_by_cell[cell], dists.shape),
                ]
            )
            dists = np.hstack(
                [
                    distances[query_rows],
                    np.where(dists <= radii[query_rows, None], dists, np.inf),
                ]
            )
            top_k = np.lexsort((candidates, dists))[:, :k]
            distances[query_rows] = np.take_along_axis(dists, top_k, axis=1)
            indexes[query_rows] = np.take_along_axis(candidates, top_k, axis=1)

    query_cells = tree.cell_of(queries)
    update_nearest(np.arange(len(queries)), query_cells)
    rows, cells = tree.cells_within(queries, np.minimum(distances[:, -1], radii))
    is_other_cell = cells != query_cells[rows]
    update_nearest(rows[is_other_cell], cells[is_other_cell])
    return distances, indexes


def _group_by_cell(rows: np.ndarray, cells: np.ndarray) -> list[tuple[int, np.ndarray]]:
    order = np.argsort(cells, kind="stable")
    unique_cells, starts = np.unique(cells[order], return_index=True)
    return list(zip(unique_cells, np.split(rows[order], starts)[1:], strict=True))


def _find_balanced_split(
    points: np.ndarray, min_points: int
) -> tuple[int, float] | None:
    """Return the axis and threshold nearest the median that keep equal values together, preferring the widest IQR."""
    n_points = len(points)
    sorted_coords = np.sort(points, axis=0)
    for axis in np.argsort(
        sorted_coords[n_points // 4] - sorted_coords[3 * n_points // 4]
    ):
        left_sizes = np.flatnonzero(np.diff(sorted_coords[:, axis])) + 1
        left_sizes = left_sizes[
            (left_sizes >= min_points) & (n_points - left_sizes >= min_points)
        ]
        if len(left_sizes):
            return int(axis), float(
                sorted_coords[
                    left_sizes[np.abs(left_sizes - n_points / 2).argmin()] - 1, axis
                ]
            )
    return None
