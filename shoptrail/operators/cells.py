"""Spatial partitioning of users by vector direction, for similarity search without an all-pairs comparison.

This is range partitioning in eight dimensions. A k-d tree, fitted on a sample of bounded size, splits the
unit sphere into regions with roughly equal user counts. A region is one *cell* or, if it is too large for a
task, is sharded into several by a hash of the user id. Each cell becomes one Spark partition.
A user is a *resident* of one cell, and is replicated as a *visitor* to the others within their search radius. The
sample only affects load balancing: exact results do not depend on it.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from shoptrail import defaults
from shoptrail.operators.kdtree import KdTree
from shoptrail.operators.scaling import normalize_for_cosine
from shoptrail.schemas import UNIT_VECTOR_COLUMNS

DIMENSIONS = len(UNIT_VECTOR_COLUMNS)
ZERO_VECTOR = f"array_repeat(0D, {DIMENSIONS})"

# Users per cell. Small tables get smaller cells, so that there are up to PARALLEL_CELLS of them.
CELL_SIZE = 65_536
MIN_CELL_SIZE = 512
PARALLEL_CELLS = 8

# These only bound the size of the sample and of the tree.
TREE_LEAVES = 16_384
SAMPLE_PER_CELL = 64
MIN_SAMPLE = 512

# Inside a task, cosines are computed for at most this many queries and about this many residents at a time.
TILE_QUERIES = 2_048
TILE_RESIDENTS = 256

# Maximum jitter added to a user's direction, which spreads duplicate vectors across several cells.
_JITTER = 1e-9
_SLACK = 10 * _JITTER

Batches = Iterator[pa.RecordBatch]


def direction_matrix(rows: pa.RecordBatch) -> np.ndarray:
    """Return the ``direction`` column as a matrix with one row per vector."""
    return rows["direction"].flatten().to_numpy().reshape(-1, DIMENSIONS)


def similarity_to_radius(similarity: np.ndarray) -> np.ndarray:
    """Convert a minimum cosine similarity to a Euclidean search radius, allowing for floating-point error."""
    return np.sqrt(np.maximum(2 - 2 * similarity, 0) + 1e-12)


def group_duplicates(rows: pa.RecordBatch) -> tuple[pa.RecordBatch, np.ndarray]:
    """Return the rows sorted by direction and ``user_id``, and the start offset of each distinct direction."""
    rows = rows.take(
        np.lexsort([rows["user_id"].to_numpy(), *direction_matrix(rows).T])
    )
    is_new_group = np.diff(direction_matrix(rows), axis=0).any(axis=1)
    return rows, np.flatnonzero(np.r_[True, is_new_group])


class CellIndex:
    """A k-d tree index over one cell's vectors, which lets a query prune most of them."""

    def __init__(self, vectors: np.ndarray, leaf_size: int = TILE_RESIDENTS):
        self.vectors = vectors
        self.boxes = KdTree(vectors, max(1, len(vectors) // leaf_size), tight=True)

    def tiles(
        self, queries: np.ndarray, radii: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield tiles of query and resident row indices that together cover all residents in each query's radius."""
        for leaf, query_rows in self.boxes.reach(queries, radii):
            for start in range(0, len(query_rows), TILE_QUERIES):
                yield query_rows[start : start + TILE_QUERIES], self.boxes.members[leaf]

    def matches(
        self, queries: np.ndarray, thresholds: np.ndarray, radii: np.ndarray
    ) -> Iterator[tuple]:
        """For each of the :meth:`tiles`, yield query rows, resident rows and cosines meeting the query's threshold."""
        for query_rows, resident_rows in self.tiles(queries, radii):
            cosines = queries[query_rows] @ self.vectors[resident_rows].T
            hits = np.flatnonzero(cosines >= thresholds[query_rows, None])
            query_idx, resident_idx = np.divmod(hits, len(resident_rows))
            yield query_rows[query_idx], resident_rows[resident_idx], cosines.ravel()[
                hits
            ].clip(-1, 1)


@dataclass(frozen=True)
class CellLayout:
    """A partitioning scheme that splits each region of a k-d tree into ``shards`` cells."""

    tree: KdTree
    shards: int

    @property
    def cells(self) -> int:
        """The total number of cells."""
        return self.tree.leaves * self.shards

    def homes(self, users: pa.RecordBatch) -> np.ndarray:
        """Return the home cell of each user."""
        shards = (_hash_fractions(users) * 2**20 % 1 * self.shards).astype(np.intp)
        return (
            self.tree.locate(_jittered_positions(users)) * self.shards + shards
        ).astype(np.int32)

    def in_reach(
        self,
        vectors: np.ndarray,
        radii: np.ndarray,
        labels: np.ndarray | None = None,
        limits: np.ndarray | None = None,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return (row, cell) pairs within each vector's radius, skipping cells whose label, if any, exceeds its limit."""
        min_labels = (
            None if labels is None else labels.reshape(-1, self.shards).min(axis=1)
        )
        regions, rows = zip(
            (0, np.empty(0, np.intp)),
            *self.tree.reach(vectors, radii + _SLACK, min_labels, limits),
        )
        rows, cells = self._every_shard(
            np.concatenate(rows), np.repeat(regions, [len(indices) for indices in rows])
        )
        mask = slice(None) if labels is None else labels[cells] <= limits[rows]
        return rows[mask], cells[mask]

    def nearest(
        self, vectors: np.ndarray, radii: np.ndarray, num_regions: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Like :meth:`in_reach`, but limited to each vector's ``num_regions`` nearest regions."""
        return self._every_shard(
            *self.tree.nearest_leaves(vectors, radii + _SLACK, num_regions)
        )

    def _every_shard(
        self, rows: np.ndarray, regions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        cells = regions[:, None] * self.shards + np.arange(self.shards)
        return np.repeat(rows, self.shards), cells.ravel().astype(np.int32)


def plan_cells(
    vectors: DataFrame, cell_size: int = CELL_SIZE
) -> tuple[CellLayout, DataFrame]:
    """Return the cell layout for z-score vectors, and the users as rows of ``cell``, ``user_id`` and ``direction``.

    The result depends only on the vectors, not on the cluster or on how the table is partitioned.
    """
    points = normalize_for_cosine(vectors).selectExpr(
        "user_id", f"array({', '.join(UNIT_VECTOR_COLUMNS)}) AS direction"
    )
    num_users = points.count()
    num_cells = max(
        1,
        math.ceil(num_users / cell_size),
        min(PARALLEL_CELLS, num_users // MIN_CELL_SIZE),
    )
    num_regions = min(num_cells, TREE_LEAVES)
    positions = np.empty((0, DIMENSIONS))
    if num_regions > 1:
        fraction = max(MIN_SAMPLE, num_regions * SAMPLE_PER_CELL) / num_users
        sample = points.where(
            f"shiftrightunsigned(xxhash64(user_id, {defaults.SEED}), 11) < {fraction * 2**53}D"
        )
        positions = np.concatenate(
            [
                positions,
                *map(
                    _jittered_positions,
                    sample.toArrow().sort_by("user_id").to_batches(),
                ),
            ]
        )
    tree = KdTree(positions, max(1, min(num_regions, len(positions))), tight=False)
    layout = CellLayout(tree, math.ceil(num_cells / tree.leaves))
    return layout, points.mapInArrow(
        partial(_assign_cells, layout),
        "cell int, user_id bigint, direction array<double>",
    )


def _hash_fractions(rows: pa.RecordBatch) -> np.ndarray:
    # Fibonacci hashing: multiplying by 2**64 over the golden ratio spreads consecutive ids evenly.
    return (
        rows["user_id"].to_numpy().astype(np.uint64)
        * np.uint64(0x9E3779B97F4A7C15)
        / 2.0**64
    )


def _jittered_positions(rows: pa.RecordBatch) -> np.ndarray:
    return direction_matrix(rows) + (_hash_fractions(rows) * _JITTER)[:, None]


def _assign_cells(layout: CellLayout, batches: Batches) -> Batches:
    for batch in batches:
        yield batch.add_column(0, "cell", pa.array(layout.homes(batch)))


def one_way(users: pa.RecordBatch, cells: np.ndarray) -> np.ndarray:
    """Allow replication in only one direction between any two cells. The direction alternates to balance the load."""
    home_cells = users["cell"].to_numpy()
    return (cells > home_cells) == ((cells + home_cells) % 2 == 0)


def replicate_to_nearby_cells(
    layout: CellLayout,
    residents: DataFrame,
    similarity: float,
    predicate: Callable[[pa.RecordBatch, np.ndarray], np.ndarray] = one_way,
) -> DataFrame:
    """Add a ``visitor`` copy of each row for every cell within the ``similarity`` radius that ``predicate`` allows.

    By default, each pair of users with at least this cosine similarity is then compared in exactly one cell.
    """

    def replicate(batches: Batches) -> Batches:
        for batch in filter(len, batches):
            rows, cells = layout.in_reach(
                direction_matrix(batch),
                similarity_to_radius(np.full(len(batch), similarity)),
            )
            users = batch.take(rows)
            is_visitor = cells != users["cell"].to_numpy()
            replicas = users.drop_columns("cell").append_column("cell", pa.array(cells))
            yield replicas.append_column("visitor", pa.array(is_visitor)).filter(
                ~is_visitor | predicate(users, cells)
            )

    payload_schema = residents.drop("cell").schema.toNullable()
    return residents.mapInArrow(
        replicate, payload_schema.add("cell", "integer").add("visitor", "boolean")
    )


def map_cells(
    layout: CellLayout,
    rows: DataFrame,
    work: Callable[[pa.RecordBatch], Batches],
    schema: str,
) -> DataFrame:
    """Repartition residents by ``cell`` and apply ``work`` to each non-empty partition."""

    def process_partition(batches: Batches) -> Batches:
        if residents := list(filter(len, batches)):
            yield from work(pa.concat_batches(residents))

    return rows.repartitionById(layout.cells, "cell").mapInArrow(
        process_partition, schema
    )


def map_visits(
    layout: CellLayout,
    rows: DataFrame,
    work: Callable[[pa.RecordBatch, Batches], Batches],
    schema: str,
) -> DataFrame:
    """Like :func:`map_cells` for rows with a ``visitor`` flag. Visitors are streamed, so they need not fit in memory."""

    def process_partition(batches: Batches) -> Batches:
        residents, first_visitors = [], []
        for batch in batches:
            residents.append(batch.filter(pc.invert(batch["visitor"])))
            if batch["visitor"].true_count:
                first_visitors.append(batch.filter(batch["visitor"]))
                break
        visitors = chain(first_visitors, batches)
        if any(map(len, residents)):
            yield from work(pa.concat_batches(residents), visitors)
        # Drain the iterator: Spark reuses a Python worker only if it has read all its input.
        for _ in visitors:
            pass

    return (
        rows.repartitionById(layout.cells, "cell")
        .sortWithinPartitions("visitor")
        .mapInArrow(process_partition, schema)
    )
