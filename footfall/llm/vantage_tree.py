"""A per-shard vantage-point tree (Yianilos, 1993) for batched nearest-neighbour search."""

from typing import NamedTuple

import numpy as np

from footfall.llm.arrays import counts_to_offsets

LEAF_SIZE = 128

# Relative tolerance that prevents rounding errors from pruning a true neighbour.
_DISTANCE_TOLERANCE = 1e-9
_NO_ID = np.iinfo(np.int64).max


class VantageTree(NamedTuple):
    """An array-backed balanced tree. The root is 1, and node `n` has children `2n` and `2n + 1`.

    The left child holds the nearer half of a node's vectors, those within its radius of the vantage
    point. `vectors` and their `ids` are stored in leaf order.
    """

    ids: np.ndarray
    vectors: np.ndarray
    vantages: np.ndarray
    radii: np.ndarray


def euclidean_distances(vectors: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Compute row-wise Euclidean distances."""
    diffs = vectors - others
    return np.sqrt((diffs * diffs).sum(axis=1))


def build_tree(ids: np.ndarray, vectors: np.ndarray, leaf_size: int) -> VantageTree:
    """Build the tree, using the vector farthest from each node's centroid as its vantage point."""
    depth = ((len(ids) - 1) // leaf_size).bit_length()
    vantage_points = np.zeros((1 << depth, vectors.shape[1]))
    radii = np.zeros(1 << depth)
    order = np.argsort(ids, kind="stable")

    def split(node: int, start: int, stop: int) -> None:
        if node < len(radii):
            points = vectors[order[start:stop]]
            middle = (start + stop) // 2
            vantage_points[node] = points[
                euclidean_distances(points, points.mean(axis=0)).argmax()
            ]
            distances = euclidean_distances(points, vantage_points[node])
            nearest_first = np.argsort(distances, kind="stable")
            order[start:stop] = order[start:stop][nearest_first]
            radii[node] = distances[nearest_first[middle - start]]
            split(2 * node, start, middle)
            split(2 * node + 1, middle, stop)

    split(1, 0, len(ids))
    return VantageTree(ids[order], vectors[order], vantage_points, radii)


class TreeSearch:
    """A search of one tree for the `count` nearest neighbours of each query, excluding its own ID.

    By the triangle inequality, the difference between a node's radius and the query's distance to
    the vantage point is a lower bound on the distance to the far subtree. That subtree is pruned if
    `relaxation` times the bound exceeds the distance to the current farthest neighbour. The search
    is exact when `relaxation` is 1.
    """

    def __init__(
        self,
        tree: VantageTree,
        ids: np.ndarray,
        queries: np.ndarray,
        count: int,
        relaxation: float,
    ):
        self._tree = tree
        self._ids = ids
        self._queries = queries
        self._relaxation = relaxation
        self._found = np.full((len(ids), count), _NO_ID)
        self._away = np.full((len(ids), count), np.inf)
        self.compared = 0
        all_rows = np.arange(len(ids))
        initial_bounds = np.full(len(ids), -1.0)
        for backtrack in (False, True):
            self._visit(1, 0, len(tree.ids), all_rows, initial_bounds, backtrack)

    def neighbours(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query ID, vector ID and distance of every neighbour found."""
        is_found = np.isfinite(self._away)
        return (
            self._ids[is_found.nonzero()[0]],
            self._found[is_found],
            self._away[is_found],
        )

    def _visit(
        self,
        node: int,
        start: int,
        stop: int,
        rows: np.ndarray,
        lower_bounds: np.ndarray,
        backtrack: bool,
    ) -> None:
        """Traverse a subtree for the queries in `rows`.

        A negative lower bound marks a query's direct path to its own leaf. The first pass follows
        only that path, to get an initial distance threshold for pruning.
        """
        if backtrack:
            should_visit = lower_bounds * self._relaxation <= self._away[rows, -1]
            should_visit &= (lower_bounds >= 0) | (node < len(self._tree.radii))
        else:
            should_visit = lower_bounds < 0
        rows = rows[should_visit]
        lower_bounds = lower_bounds[should_visit]
        if not len(rows):
            return
        if node >= len(self._tree.radii):
            self._scan_leaf(slice(start, stop), rows)
            return
        radius = self._tree.radii[node]
        middle = (start + stop) // 2
        distances = euclidean_distances(self._queries[rows], self._tree.vantages[node])
        far_bounds = np.maximum(
            lower_bounds,
            np.maximum(
                np.abs(distances - radius) - _DISTANCE_TOLERANCE * (distances + radius),
                0,
            ),
        )
        self._visit(
            2 * node,
            start,
            middle,
            rows,
            np.where(distances < radius, lower_bounds, far_bounds),
            backtrack,
        )
        self._visit(
            2 * node + 1,
            middle,
            stop,
            rows,
            np.where(distances < radius, far_bounds, lower_bounds),
            backtrack,
        )

    def _scan_leaf(self, leaf: slice, rows: np.ndarray) -> None:
        """Prefilter a leaf with one matrix product, then compute exact distances to candidates."""
        vectors = self._tree.vectors[leaf]
        ids = self._tree.ids[leaf]
        queries = self._queries[rows]
        self.compared += len(rows) * len(ids)
        sq_norm_sums = (queries * queries).sum(axis=1)[:, None] + (
            vectors * vectors
        ).sum(axis=1)
        sq_lower_bounds = (
            sq_norm_sums * (1 - _DISTANCE_TOLERANCE) - 2 * queries @ vectors.T
        )
        is_candidate = (sq_lower_bounds <= self._away[rows, -1:] ** 2) & (
            self._ids[rows, None] != ids
        )
        query_indices, vector_indices = is_candidate.nonzero()
        if not len(query_indices):
            return
        distances = np.empty(len(query_indices))
        for start in range(0, len(query_indices), len(self._ids) + 1024):
            batch = slice(start, start + len(self._ids) + 1024)
            distances[batch] = euclidean_distances(
                queries[query_indices[batch]], vectors[vector_indices[batch]]
            )
        self._merge(rows[query_indices], ids[vector_indices], distances)

    def _merge(self, rows: np.ndarray, ids: np.ndarray, distances: np.ndarray) -> None:
        """Merge candidates into each query's k nearest neighbours, breaking ties by smallest ID."""
        updated_rows, candidate_counts = np.unique(rows, return_counts=True)
        k = self._away.shape[1]
        rows = np.append(rows, np.repeat(updated_rows, k))
        ids = np.append(ids, self._found[updated_rows])
        distances = np.append(distances, self._away[updated_rows])
        top_k_positions = counts_to_offsets(candidate_counts + k)[
            :-1, None
        ] + np.arange(k)
        top_k = np.lexsort((ids, distances, rows))[top_k_positions]
        self._found[updated_rows], self._away[updated_rows] = (
            ids[top_k],
            distances[top_k],
        )
