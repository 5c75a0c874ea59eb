"""In-memory k-means on an array of weighted points: a task's block of vectors, or a small summary of the dataset."""

import numpy as np

NUM_RESTARTS = 10
MAX_ITERATIONS = 100

# Squared distances within this tolerance are treated as tied.
_TIE_TOLERANCE = 1e-12


def _excess_squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return the squared distance for each centre and point, minus the minimum for that point."""
    # The squared norm of the point is the same for all centres, so it is omitted.
    scores = -2 * centres @ points.T
    scores += (centres * centres).sum(axis=1)[:, None]
    scores -= scores.min(axis=0)
    return scores


def nearest(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return the index of each point's nearest centre, breaking ties by lowest index."""
    return (_excess_squared_distances(points, centres) <= _TIE_TOLERANCE).argmax(axis=0)


def reassign(
    points: np.ndarray, centres: np.ndarray, prev_centres: np.ndarray | None
) -> tuple[np.ndarray, ...]:
    """Return each point's :func:`nearest` centre, the squared distance to it, and whether its assignment changed.

    Without ``prev_centres``, every point counts as changed. By the triangle inequality, an assignment can have changed
    only if a second centre is farther by at most twice the largest centre shift. Only those points are rechecked.
    """
    excess = _excess_squared_distances(points, centres)
    labels = (excess <= _TIE_TOLERANCE).argmax(axis=0)
    sq_distances = squared_distances(points, centres.take(labels, axis=0))
    changed = np.full(len(points), prev_centres is None)
    if prev_centres is not None:
        margin = 2 * np.sqrt(
            squared_distances(centres, prev_centres).max()
        ) + 2 * np.sqrt(_TIE_TOLERANCE)
        num_candidates = (excess <= margin * (2 * np.sqrt(sq_distances) + margin)).sum(
            axis=0, dtype=np.int32
        )
        ambiguous = np.flatnonzero(num_candidates > 1)
        changed[ambiguous] = labels[ambiguous] != nearest(
            points.take(ambiguous, axis=0), prev_centres
        )
    return labels, sq_distances, changed


def squared_distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Return the squared distance from each point to the matching row of ``others``, or to a single point."""
    diffs = points - others
    return np.einsum("ij,ij->i", diffs, diffs)


def sums_by_label(values: np.ndarray, labels: np.ndarray, count: int) -> np.ndarray:
    """Sum the rows of ``values`` by label, returning one row for each label below ``count``."""
    return (labels == np.arange(count)[:, None]).astype(float) @ values


def error(points: np.ndarray, weights: np.ndarray, centres: np.ndarray) -> float:
    """Return the inertia: the weighted sum of squared distances from the points to their nearest centres."""
    return weights @ squared_distances(points, centres[nearest(points, centres)])


def init_kmeans_plus_plus(
    points: np.ndarray, weights: np.ndarray, count: int, rng: np.random.Generator
) -> np.ndarray:
    """Sample up to ``count`` distinct initial centres with k-means++, favouring points far from those already chosen."""
    centres = []
    sampling_weights = weights
    min_sq_distances = np.inf
    while len(centres) < count and sampling_weights.any():
        centres.append(
            points[rng.choice(len(points), p=sampling_weights / sampling_weights.sum())]
        )
        min_sq_distances = np.minimum(
            min_sq_distances, squared_distances(points, centres[-1])
        )
        sampling_weights = weights * min_sq_distances
    return np.array(centres)


def run_lloyd(
    points: np.ndarray, weights: np.ndarray, centres: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run Lloyd's algorithm until convergence or ``MAX_ITERATIONS``. Return the centres and their weights."""
    weighted = np.column_stack([weights, points * weights[:, None]])
    for _ in range(MAX_ITERATIONS):
        cluster_weights, sums = np.hsplit(
            sums_by_label(weighted, nearest(points, centres), len(centres)), [1]
        )
        prev_centres = centres
        centres = np.divide(
            sums, cluster_weights, out=centres.copy(), where=cluster_weights > 0
        )
        if np.array_equal(prev_centres, centres):
            break
    return centres, cluster_weights.ravel()


def best_centres(
    points: np.ndarray, weights: np.ndarray, count: int, seed: int
) -> np.ndarray:
    """Return the best restart's centres by descending weight; fewer than ``count`` if too few points are distinct."""
    rng = np.random.default_rng(seed)
    runs = [
        run_lloyd(points, weights, init_kmeans_plus_plus(points, weights, count, rng))
        for _ in range(NUM_RESTARTS)
    ]
    centres, cluster_weights = min(runs, key=lambda run: error(points, weights, run[0]))
    return centres[np.lexsort([*centres.round(6).T, -cluster_weights.round(6)])]
