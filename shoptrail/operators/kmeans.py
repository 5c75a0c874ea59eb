"""K-means over all users' z-score vectors: fitting, refining saved centres, and cluster assignment.

MLlib's estimator does not accept initial centres, is not deterministic across partitionings, and fits one
model at a time. This implementation caches the vectors once as NumPy blocks. Each iteration of Lloyd's
algorithm is a single scan that is shared by any number of models and returns a few aggregates per centre.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shoptrail import defaults
from shoptrail.functions import named
from shoptrail.functions.vectors import dot, point, squared_distance
from shoptrail.operators.centres import (
    best_centres,
    nearest,
    reassign,
    squared_distances,
    sums_by_label,
)
from shoptrail.schemas import FEATURES, Z_SCORE_COLUMNS
from shoptrail.sources.tables import create_local_table

DIMENSIONS = len(Z_SCORE_COLUMNS)
MAX_CENTRES = 1_000

# Size of the weighted sample used to choose the initial centres.
CORESET_SIZE = 1_024

# A fit from scratch converges once at most this fraction of users is reassigned in an iteration.
TOLERANCE = 0.005

# Above this many tasks, partial sums are aggregated in a shuffle before being collected to the driver.
MAX_FETCHED_TASKS = 256

CLUSTER_COLUMNS = {
    "users": "bigint",
    "squared_error": "double",
    **dict.fromkeys(Z_SCORE_COLUMNS, "double"),
}

Centres = Mapping[int, Sequence[float]]


@dataclass(frozen=True)
class Clusters:
    """Per-cluster statistics from assigning every vector to the nearest of ``centres``."""

    centres: np.ndarray
    users: np.ndarray
    squared_errors: np.ndarray
    means: np.ndarray
    """Mean vector of each cluster, or its centre if the cluster is empty."""
    moved: int
    """Number of vectors reassigned since the previous iteration."""

    def rows(self) -> list[tuple]:
        """Return one tuple of ``CLUSTER_COLUMNS`` per centre."""
        return list(zip(self.users, self.squared_errors, *self.centres.T))


# A model's current and previous centres. The latter is None in the first iteration.
_Step = tuple[np.ndarray, np.ndarray | None]


def _pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.record_batch({"block": [np.column_stack(batch.columns).tobytes()]})


def _sum_blocks(
    steps: Sequence[_Step], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Aggregate a partition by model and centre: vector count, squared error, reassignment count and vector sum."""
    totals = [np.zeros((len(centres), 3 + DIMENSIONS)) for centres, _ in steps]
    for block in (block for batch in batches for block in batch["block"]):
        points = np.frombuffer(block.as_buffer()).reshape(-1, DIMENSIONS)
        values = np.column_stack([np.ones((len(points), 3)), points])
        for total, (centres, previous_centres) in zip(totals, steps):
            labels, values[:, 1], values[:, 2] = reassign(
                points, centres, previous_centres
            )
            total += sums_by_label(values, labels, len(centres))
    flat_totals = np.concatenate(totals).ravel()
    yield pa.record_batch({"slot": np.arange(len(flat_totals)), "total": flat_totals})


@contextmanager
def _cached_scanner(
    vectors: DataFrame,
) -> Iterator[Callable[[Sequence[_Step]], list[Clusters]]]:
    """Cache the vectors and yield a function that runs the assignment step for several models in one scan.

    The cache preserves lineage, so blocks are recomputed if an executor is lost.
    """
    blocks = (
        vectors.selectExpr(*Z_SCORE_COLUMNS)
        .mapInArrow(_pack_blocks, "block binary")
        .persist()
    )

    def scan(steps: Sequence[_Step]) -> list[Clusters]:
        sums = blocks.mapInArrow(
            partial(_sum_blocks, steps), "slot bigint, total double"
        )
        if num_partitions > MAX_FETCHED_TASKS:
            sums = sums.groupBy("slot").agg(*named(total="sum(total)"))
        sizes = [len(centres) for centres, _ in steps]
        totals = np.zeros((sum(sizes), 3 + DIMENSIONS))
        for slot, total in sums.collect():
            totals.flat[slot] += total
        results = []
        for (centres, _), total in zip(steps, np.split(totals, np.cumsum(sizes))):
            counts, errors, reassigned, vector_sums = np.hsplit(total, [1, 2, 3])
            means = np.divide(vector_sums, counts, out=centres.copy(), where=counts > 0)
            results.append(
                Clusters(
                    centres,
                    counts.ravel().astype(int),
                    errors.ravel(),
                    means,
                    int(reassigned.sum()),
                )
            )
        return results

    try:
        num_partitions = blocks.rdd.getNumPartitions()
        yield scan
    finally:
        blocks.unpersist()


def build_coreset(
    vectors: DataFrame, size: int = CORESET_SIZE, seed: int = defaults.SEED
) -> tuple[np.ndarray, np.ndarray]:
    """Sample at most ``size`` distinct vectors, weighted to represent all users.

    Frequent vectors and those far from the mean are the most likely to be sampled (Bachem, Lucic and Krause,
    "Scalable k-means clustering via lightweight coresets", 2018), so outliers are not missed. Priority
    sampling on a hash of the user id makes the sample independent of the table's partitioning.
    """
    uniform_expr = (
        f"(shiftrightunsigned(xxhash64(first_user, {seed}), 11) + 1) / {2.0**53}D"
    )
    sample = (
        vectors.groupBy(*Z_SCORE_COLUMNS)
        .agg(*named(copies="count(*)", first_user="min(user_id)"))
        .select(
            "*",
            *named(
                importance=f"copies * (1 + {dot(Z_SCORE_COLUMNS, Z_SCORE_COLUMNS)} / {DIMENSIONS})"
            ),
        )
        .selectExpr(
            f"importance / ({uniform_expr}) AS priority",
            "importance",
            "copies",
            *Z_SCORE_COLUMNS,
        )
        .orderBy("priority", ascending=False)
        .limit(size + 1)
        # Unlike collect(), this merges the per-task candidates on an executor and fetches only the top rows.
        .toArrow()
    )
    priority, importance, counts, *coordinates = (
        column.to_numpy() for column in sample.columns
    )
    threshold = priority[size] if len(sample) > size else 0.0
    weights = counts * np.maximum(1, threshold / importance)
    return np.column_stack(coordinates)[:size], weights[:size]


def build_micro_clusters(
    vectors: DataFrame, size: int, seed: int = defaults.SEED
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce the vectors to at most ``size`` micro-clusters and return their means and user counts."""
    points, weights = build_coreset(vectors, size, seed)
    if not len(points):
        return points, weights
    with _cached_scanner(vectors) as scan:
        (clusters,) = scan([(points, None)])
    return clusters.means, clusters.users.astype(float)


def fit_models(
    vectors: DataFrame,
    k_values: Sequence[int],
    seed: int = defaults.SEED,
    max_iterations: int = defaults.MAX_ITERATIONS,
) -> dict[int, Clusters]:
    """Fit one model per value of k, sharing scans between models. Empty input produces no models.

    Each model is initialised from the best of several runs on the sample from :func:`build_coreset`, then iterates
    over all users. It has fewer than k centres only if there are fewer than k distinct vectors.
    """
    points, weights = build_coreset(vectors, max(CORESET_SIZE, 4 * max(k_values)), seed)
    if not len(points):
        return {}
    steps = {k: (best_centres(points, weights, k, seed), None) for k in k_values}
    models = {}
    with _cached_scanner(vectors) as scan:
        for _ in range(max_iterations):
            models.update(zip(steps, scan(list(steps.values()))))
            steps = {
                k: (_update_centres(model, points), model.centres)
                for k, model in models.items()
                if model.moved > TOLERANCE * model.users.sum() or not model.users.all()
            }
            if not steps:
                break
    return models


def _update_centres(model: Clusters, candidates: np.ndarray) -> np.ndarray:
    """Return the cluster means, reinitialising each empty cluster at the candidate farthest from its nearest centre."""
    centres = model.means.copy()
    for empty_cluster in np.flatnonzero(model.users == 0):
        sq_distances = squared_distances(
            candidates, centres[nearest(candidates, centres)]
        )
        centres[empty_cluster] = candidates[sq_distances.argmax()]
    return centres


def read_centres(table: DataFrame) -> dict[int, list[float]]:
    """Collect a table of ``centre_id`` and per-feature z-scores into a dict of coordinates, in ascending id order."""
    rows = (
        table.selectExpr("centre_id", *FEATURES)
        .orderBy("centre_id")
        .limit(MAX_CENTRES + 1)
        .collect()
    )
    if not 0 < len(rows) <= MAX_CENTRES:
        raise ValueError(f"A table of centres must have from 1 to {MAX_CENTRES} rows")
    return {centre_id: coordinates for centre_id, *coordinates in rows}


def assign(vectors: DataFrame, centres: Centres) -> DataFrame:
    """Add the nearest centre's ``centre_id`` and ``distance``, breaking ties by lowest id. Supports streaming input."""
    candidate_structs = ", ".join(
        f"named_struct('gap', {squared_distance(Z_SCORE_COLUMNS, point(coordinates))}, 'id', bigint('{centre_id}'))"
        for centre_id, coordinates in centres.items()
    )
    return vectors.selectExpr(
        "*", f"array_min(array({candidate_structs})) AS best"
    ).selectExpr(*vectors.columns, "best.id AS centre_id", "sqrt(best.gap) AS distance")


def fit_centres(
    vectors: DataFrame, count: int = defaults.NUM_SEGMENTS, seed: int = defaults.SEED
) -> Centres:
    """Fit one model and return its centres, numbered from 0. Empty input produces a single centre at the origin."""
    models = fit_models(vectors, [count], seed)
    return dict(
        enumerate(models[count].centres.tolist() if models else [[0.0] * DIMENSIONS])
    )


def with_segments(vectors: DataFrame, centres: Centres) -> DataFrame:
    """Add ``segment`` and ``distance`` using :func:`assign`, treating centre ids as segment numbers."""
    return assign(vectors, centres).selectExpr(
        *vectors.columns, "int(centre_id) AS segment", "distance"
    )


def fit_segments(
    vectors: DataFrame, count: int = defaults.NUM_SEGMENTS, seed: int = defaults.SEED
) -> DataFrame:
    """Fit one model and assign each input vector to a segment."""
    return with_segments(vectors, fit_centres(vectors, count, seed))


def sweep_k(
    vectors: DataFrame, k_values: Sequence[int] = range(2, 9), seed: int = defaults.SEED
) -> DataFrame:
    """Fit one model per segment count ``k`` and return the centres, cluster sizes and errors for model selection."""
    models = fit_models(vectors, k_values, seed)
    rows = [
        (k, segment, *row)
        for k, model in models.items()
        for segment, row in enumerate(model.rows())
    ]
    return create_local_table(
        vectors.sparkSession, rows, {"k": "int", "segment": "int", **CLUSTER_COLUMNS}
    )


def evaluate(vectors: DataFrame, centres: np.ndarray) -> DataFrame:
    """Return the user count and squared error for each fixed centre, numbered from 0 in ``segment``."""
    with _cached_scanner(vectors) as scan:
        (clusters,) = scan([(centres, None)])
    rows = [(segment, *row) for segment, row in enumerate(clusters.rows())]
    return create_local_table(
        vectors.sparkSession, rows, {"segment": "int", **CLUSTER_COLUMNS}
    )


def refine_centres(
    vectors: DataFrame, start: Centres, max_iterations: int = defaults.MAX_ITERATIONS
) -> DataFrame:
    """Run Lloyd's algorithm from the given centres until no user is reassigned, preserving centre ids.

    Returns one row per centre with its final position, user count, squared error relative to that position, and
    the iteration count in ``rounds``. Centres of empty clusters are left unchanged.
    """
    centre_ids = sorted(start)
    step = (np.array([start[centre_id] for centre_id in centre_ids], dtype=float), None)
    with _cached_scanner(vectors) as scan:
        for iteration in range(1, max_iterations + 1):
            (model,) = scan([step])
            if iteration > 1 and not model.moved:
                break
            step = (model.means, model.centres)
    # Shifting a centre to the mean of its n vectors reduces their squared error by n times the squared shift.
    errors = np.maximum(
        model.squared_errors
        - model.users * squared_distances(model.means, model.centres),
        0,
    )
    rows = zip(
        centre_ids, model.users, errors, [iteration] * len(centre_ids), *model.means.T
    )
    columns = {
        "centre_id": "bigint",
        "users": "bigint",
        "squared_error": "double",
        "rounds": "int",
    }
    return create_local_table(vectors.sparkSession, rows, columns | CLUSTER_COLUMNS)
