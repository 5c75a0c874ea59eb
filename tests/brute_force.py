"""Brute-force NumPy reference implementations for validating the Spark models and searches."""

from collections.abc import Iterable

import numpy as np
from pyspark.sql import DataFrame

from shoptrail.schemas import Z_SCORE_COLUMNS
from tests.support import rows


def to_user_matrix(
    df: DataFrame, columns: Iterable[str] = Z_SCORE_COLUMNS
) -> np.ndarray:
    """Collect the given columns into a matrix ordered by user id."""
    return np.array([row[1:] for row in rows(df, "user_id", *columns)])


def cosine_similarities(points: np.ndarray) -> np.ndarray:
    """Compute pairwise cosine similarities, using 0 for vectors with a near-zero norm."""
    norms = np.linalg.norm(points, axis=1, keepdims=True)
    unit_vectors = np.divide(
        points, norms, out=np.zeros_like(points), where=norms >= 1e-10
    )
    return (unit_vectors @ unit_vectors.T).clip(-1, 1)


def neighbours(points: np.ndarray, count: int) -> list[list[tuple[int, float]]]:
    """Return each row's ``count`` nearest neighbours as (index, cosine similarity) pairs, excluding the row itself."""
    neighbour_lists = []
    for user, similarities in enumerate(cosine_similarities(points)):
        ranked = [
            other
            for other in np.argsort(-similarities.round(9), kind="stable")
            if other != user
        ]
        neighbour_lists.append(
            [(other, similarities[other]) for other in ranked[:count]]
        )
    return neighbour_lists


def components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> set[frozenset[int]]:
    """Return the connected components of the graph."""
    component_by_node = {node: {node} for node in nodes}
    for a, b in edges:
        if component_by_node[a] is not component_by_node[b]:
            component_by_node[a] |= component_by_node[b]
            component_by_node.update(
                dict.fromkeys(component_by_node[b], component_by_node[a])
            )
    return set(map(frozenset, component_by_node.values()))


def squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Compute the squared Euclidean distance from every point to every centre."""
    return ((points[:, None] - centres[None]) ** 2).sum(axis=2)


def run_lloyd_kmeans(
    points: np.ndarray, centres: np.ndarray, max_iter: int = 100
) -> tuple[np.ndarray, np.ndarray, int]:
    """Run Lloyd's algorithm and return the final centres, labels and iteration count."""
    centres, labels = centres.copy(), None
    for iteration in range(1, max_iter + 1):
        previous_labels = labels
        labels = squared_distances(points, centres).argmin(axis=1)
        for label in set(labels):
            centres[label] = points[labels == label].mean(axis=0)
        if np.array_equal(previous_labels, labels):
            break
    return centres, labels, iteration


def best_kmeans_error(points: np.ndarray, count: int) -> float:
    """Return the lowest sum of squared errors over ten k-means runs with k-means++ initialisation."""
    rng, errors = np.random.default_rng(0), []
    for _ in range(10):
        centres = points[[rng.integers(len(points))]]
        while len(centres) < count:
            weights = squared_distances(points, centres).min(axis=1)
            centres = np.vstack(
                [centres, rng.choice(points, p=weights / weights.sum())]
            )
        errors.append(
            squared_distances(points, run_lloyd_kmeans(points, centres)[0])
            .min(axis=1)
            .sum()
        )
    return min(errors)


def assert_good_segments(
    points: np.ndarray, labels: np.ndarray, count: int = 5
) -> None:
    """Assert that no segment is empty, nearly all users are closest to their own centre, and the error is near the best."""
    assert set(labels) == set(range(count))
    sq_distances = squared_distances(
        points,
        np.array([points[labels == label].mean(axis=0) for label in range(count)]),
    )
    assert (sq_distances.argmin(axis=1) == labels).mean() >= 0.98
    assert sq_distances[
        np.arange(len(points)), labels
    ].sum() <= 1.1 * best_kmeans_error(points, count)
