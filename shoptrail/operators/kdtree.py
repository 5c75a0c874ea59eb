"""A k-d tree that partitions space into boxes with equal point counts and supports radius queries over them."""

from collections.abc import Iterator

import numpy as np


class KdTree:
    """A k-d tree with a fixed number of leaves, built from at least that many points.

    Node ``n`` has children ``2n + 1`` and ``2n + 2``. If ``tight``, each node has the minimal bounding box of its points
    and ``members`` holds their indices per leaf. Otherwise the boxes cover the whole space, so any point is in a leaf.
    """

    def __init__(self, points: np.ndarray, num_leaves: int, *, tight: bool):
        self.leaves = num_leaves
        self._first_leaf = num_leaves - 1
        num_nodes = 2 * num_leaves - 1
        self._axis = np.zeros(num_nodes, dtype=np.intp)
        self._cut = np.zeros(num_nodes)
        self._low = np.full((num_nodes, points.shape[1]), -np.inf)
        self._high = np.full((num_nodes, points.shape[1]), np.inf)

        leaf_counts = np.ones(num_nodes, dtype=np.int64)
        for node in range(num_nodes - 1, 0, -2):
            leaf_counts[node // 2 - 1] = leaf_counts[node - 1] + leaf_counts[node]

        rows_by_node = {0: np.arange(len(points))}
        for node in range(num_nodes):
            node_points = points[rows_by_node[node]]
            if tight:
                self._low[node], self._high[node] = node_points.min(
                    axis=0
                ), node_points.max(axis=0)
            if node < self._first_leaf:
                left, right = 2 * node + 1, 2 * node + 2
                left_size = len(node_points) * leaf_counts[left] // leaf_counts[node]
                order = self._split(node, node_points, left_size)
                rows_by_node[left], rows_by_node[right] = np.split(
                    rows_by_node.pop(node)[order], [left_size]
                )
        self.members = (
            [rows_by_node[node] for node in range(self._first_leaf, num_nodes)]
            if tight
            else []
        )

    def _split(self, node: int, node_points: np.ndarray, left_size: int) -> np.ndarray:
        """Split a node on its highest-variance axis and return indices with the left child's points first."""
        axis = node_points.var(axis=0).argmax()
        order = np.argpartition(node_points[:, axis], left_size)
        self._axis[node], self._cut[node] = axis, node_points[order[left_size], axis]
        left, right = 2 * node + 1, 2 * node + 2
        self._low[[left, right]], self._high[[left, right]] = (
            self._low[node],
            self._high[node],
        )
        self._high[left, axis] = self._low[right, axis] = self._cut[node]
        return order

    def locate(self, points: np.ndarray) -> np.ndarray:
        """Return the leaf index of each point."""
        nodes = np.zeros(len(points), dtype=np.intp)
        while len(active_rows := np.flatnonzero(nodes < self._first_leaf)):
            parents = nodes[active_rows]
            nodes[active_rows] = (
                2 * parents
                + 1
                + (points[active_rows, self._axis[parents]] >= self._cut[parents])
            )
        return nodes - self._first_leaf

    def _squared_gaps(self, points: np.ndarray, nodes: int | np.ndarray) -> np.ndarray:
        deltas = points - np.clip(points, self._low[nodes], self._high[nodes])
        return np.einsum("ij,ij->i", deltas, deltas)

    def reach(
        self,
        points: np.ndarray,
        radii: np.ndarray,
        labels: np.ndarray | None = None,
        max_labels: np.ndarray | None = None,
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each leaf within the search radius of any point, with the row indices of the matching points.

        If leaf ``labels`` are given, each point skips leaves whose label exceeds its entry in ``max_labels``.
        """
        if labels is not None:
            min_labels = np.r_[np.zeros(self._first_leaf, labels.dtype), labels]
            for node in reversed(range(self._first_leaf)):
                min_labels[node] = min(
                    min_labels[2 * node + 1], min_labels[2 * node + 2]
                )
        stack = [(0, np.arange(len(points)))]
        while stack:
            node, rows = stack.pop()
            if labels is not None:
                rows = rows[max_labels[rows] >= min_labels[node]]
            rows = rows[self._squared_gaps(points[rows], node) <= radii[rows] ** 2]
            if len(rows) and node < self._first_leaf:
                stack += [(2 * node + 2, rows), (2 * node + 1, rows)]
            elif len(rows):
                yield node - self._first_leaf, rows

    def nearest_leaves(
        self, points: np.ndarray, radii: np.ndarray, count: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return (row, leaf) index pairs for up to ``count`` leaves within each point's radius, using beam search."""
        rows = np.arange(len(points))
        nodes = np.zeros(len(points), dtype=np.intp)
        while (is_internal := nodes < self._first_leaf).any():
            rows = np.concatenate(
                [rows[~is_internal], rows[is_internal], rows[is_internal]]
            )
            nodes = np.concatenate(
                [
                    nodes[~is_internal],
                    2 * nodes[is_internal] + 1,
                    2 * nodes[is_internal] + 2,
                ]
            )
            sq_distances = self._squared_gaps(points[rows], nodes)
            beam = np.flatnonzero(sq_distances <= radii[rows] ** 2)
            beam = beam[np.lexsort([sq_distances[beam], rows[beam]])]
            beam = beam[
                np.arange(len(beam)) - np.searchsorted(rows[beam], rows[beam]) < count
            ]
            rows, nodes = rows[beam], nodes[beam]
        return rows, nodes - self._first_leaf
