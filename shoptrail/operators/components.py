"""Connected components of an undirected graph, computed by iterative contraction until no edges remain.

Each iteration merges every node into its lowest-ranked neighbour, or itself. Every third one ranks the nodes by a new
hash, which removes a constant fraction of them regardless of path length (Bögeholz, Brand and Todor,
"In-database connected component analysis", 2020). Between iterations each task replaces its local edges with stars
centred on their minimum nodes, and the iterations that rank nodes by id collapse those stars in one step.
"""

import math
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shoptrail.functions import named
from shoptrail.operators.skew import ROWS_PER_LANE, salted_join
from shoptrail.sources.scratch import materialize

MAX_EDGES_IN_MEMORY = 1_000_000


class UnionFind:
    """A vectorised union-find over the integers below ``size``. A set's root is its smallest member."""

    def __init__(self, size: int):
        self._parents = np.arange(size)

    def roots(self, nodes: np.ndarray) -> np.ndarray:
        """Find the root of each node."""
        while True:
            parents = self._parents[nodes]
            grandparents = self._parents[parents]
            if np.array_equal(parents, grandparents):
                return grandparents
            self._parents[nodes] = grandparents

    def join(self, left: np.ndarray, right: np.ndarray) -> None:
        """Merge the sets of each pair of nodes."""
        while len(left):
            left, right = np.split(self.roots(np.r_[left, right]), 2)
            is_disjoint = left != right
            left = left[is_disjoint]
            right = right[is_disjoint]
            np.minimum.at(
                self._parents, np.maximum(left, right), np.minimum(left, right)
            )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return rows of ``node`` and ``component`` for an edge list with the bigint columns ``a`` and ``b``.

    A component's id is one of its nodes. Nodes with only self-loops or edges to null are omitted.
    """
    # Materialise first: the edges may be nondeterministic, and a shuffle could mix output from two task attempts.
    edges = materialize(edges.where("a != b"))
    contractions = []
    while num_edges := edges.count():
        # The graph shrinks every iteration, so scale the number of tasks down with it, to a minimum of one per core.
        num_tasks = max(
            edges.sparkSession.sparkContext.defaultParallelism,
            math.ceil(num_edges / MAX_EDGES_IN_MEMORY),
        )
        stars = materialize(
            edges.coalesce(num_tasks).mapInArrow(
                _build_star_edges, "a bigint, b bigint"
            )
        )
        rank = (
            f"xxhash64(other, {len(contractions)})"
            if len(contractions) % 3 == 2
            else "other"
        )
        pairs = stars.selectExpr("stack(4, a, a, a, b, b, a, b, b) AS (node, other)")
        merges = materialize(
            pairs.groupBy("node")
            .agg(*named(target=f"min_by(other, {rank})"))
            .coalesce(num_tasks)
        )
        contractions.append((merges, num_edges, num_tasks))
        for endpoint, other_endpoint in ("ab", "ba"):
            relabelled = _adaptive_join(
                stars, num_edges, merges.withColumnRenamed("node", endpoint), endpoint
            )
            stars = relabelled.selectExpr(
                f"target AS {endpoint}", other_endpoint
            ).coalesce(num_tasks)
        edges = stars.where("a != b").selectExpr(
            "least(a, b) AS a", "greatest(a, b) AS b"
        )
        edges = materialize(edges.distinct().coalesce(num_tasks))

    components = (contractions.pop()[0] if contractions else edges).toDF(
        "node", "component"
    )
    for merges, num_edges, num_tasks in reversed(contractions):
        expanded = _adaptive_join(
            merges,
            2 * num_edges,
            components.withColumnRenamed("node", "target"),
            "target",
            "left",
        )
        expanded = expanded.selectExpr(
            "node", "coalesce(component, target) AS component"
        )
        components = materialize(expanded.coalesce(num_tasks))
    return components


def _adaptive_join(
    df: DataFrame, max_rows: int, lookup: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Use :func:`salted_join`, or a plain join to skip hot-key detection when there are too few rows for skew."""
    return (
        df.join(lookup, key, how)
        if max_rows <= ROWS_PER_LANE
        else salted_join(df, lookup, key, how)
    )


def _build_star_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    batches = iter(batches)
    for first_batch in batches:
        edges = pa.concat_batches(
            [
                first_batch,
                *islice(batches, MAX_EDGES_IN_MEMORY // max(1, len(first_batch))),
            ]
        )
        nodes, endpoints = np.unique(
            np.r_[edges["a"].to_numpy(), edges["b"].to_numpy()], return_inverse=True
        )
        union_find = UnionFind(len(nodes))
        union_find.join(*np.split(endpoints, 2))
        roots = nodes[union_find.roots(np.arange(len(nodes)))]
        yield pa.record_batch({"a": nodes, "b": roots}).filter(nodes != roots)
