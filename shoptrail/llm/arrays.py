"""Executor-side NumPy helpers. A list of lists is stored as a flat array plus the ``offsets`` of its sublists."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np

GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def random_uint64(count: int, seed: int) -> np.ndarray:
    """Generate pseudo-random 64-bit values that are reproducible across machines and NumPy versions."""
    return mix64(
        (np.arange(1, count + 1, dtype=np.uint64) + np.uint64(seed << 32))
        * GOLDEN_GAMMA
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert sublist sizes to start offsets, followed by the total size."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the sublist that each element belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    indices = np.repeat(starts - offsets[:-1], sizes)
    indices += np.arange(offsets[-1])
    return indices


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of equal values."""
    is_boundary = np.ones(len(values) + 1, dtype=bool)
    np.not_equal(values[1:], values[:-1], out=is_boundary[1:-1])
    return np.flatnonzero(is_boundary)


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order."""
    values = np.sort(values)
    return values[run_offsets(values)[:-1]]


def find_consecutive_ranges(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the first and last value of each run of consecutive integers in an ascending array."""
    offsets = run_offsets(values - np.arange(len(values)))
    return values[offsets[:-1]], values[offsets[1:] - 1]


def chunk_ranges(offsets: np.ndarray, chunk_size: int) -> Iterator[tuple[int, int]]:
    """Group sublists into index ranges of about ``chunk_size`` elements. Sublists are never split, even if larger."""
    num_chunks = -(-int(offsets[-1] - offsets[0]) // chunk_size)
    split_points = np.searchsorted(
        offsets, np.linspace(offsets[0], offsets[-1], num_chunks + 1)[1:-1]
    )
    return pairwise(sorted({0, *split_points.tolist(), len(offsets) - 1}))


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of each sliding window of ``width`` values."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def sliding_hash(hashes: np.ndarray, width: int, current_width: int = 1) -> np.ndarray:
    """Hash each sliding window of ``width`` items, given the hashes of windows of ``current_width`` items."""
    while current_width < width:
        step = min(current_width, width - current_width)
        combined = hashes[:-step] * GOLDEN_GAMMA
        combined ^= combined >> 29
        combined += hashes[step:]
        hashes = combined
        current_width += step
    return mix64(hashes)


def find_covered_ranges(
    starts: np.ndarray, ends: np.ndarray, min_coverage: int = 1
) -> tuple[np.ndarray, np.ndarray]:
    """Return the maximal integer ranges covered by at least ``min_coverage`` of the closed intervals."""
    starts = np.sort(starts)[min_coverage - 1 :]
    ends = np.sort(ends)[: len(starts)]
    starts, ends = starts[starts <= ends], ends[starts <= ends]
    is_boundary = np.ones(len(starts) + 1, dtype=bool)
    is_boundary[1:-1] = starts[1:] > ends[:-1] + 1
    return starts[is_boundary[:-1]], ends[is_boundary[1:]]


def nearest_smaller(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of each element's previous and next smaller value (-1 and ``len(values)`` if none)."""
    return (
        _previous_smaller(values),
        len(values) - 1 - _previous_smaller(values[::-1].copy())[::-1],
    )


def _previous_smaller(values: np.ndarray) -> np.ndarray:
    """Find previous smaller indices with a min segment tree: ascend to a smaller left sibling, then descend into it."""
    levels = [values]
    while len(children := levels[-1]) > 1:
        levels.append(np.minimum(children[:-1:2], children[1::2]))
    result = np.full(len(values), -1)
    pending = np.arange(len(values))
    for height, minima in enumerate(levels):
        nodes = pending >> height
        found = (nodes & 1).astype(bool) & (minima[nodes - 1] < values[pending])
        indices = pending.compress(found)
        nodes = nodes.compress(found) - 1
        pending = pending.compress(~found)
        thresholds = values[indices]
        for level in reversed(levels[:height]):
            nodes = 2 * nodes + (level[2 * nodes + 1] < thresholds)
        result[indices] = nodes
    return result


def stable_argsort(hashes: np.ndarray) -> np.ndarray:
    """Return the stable ``argsort`` of uint64 hashes, using a faster plain sort when the high bits decide the order."""
    index_mask = np.uint64((1 << len(hashes).bit_length()) - 1)
    order = (
        np.sort(hashes & ~index_mask | np.arange(len(hashes), dtype=np.uint64))
        & index_mask
    ).view(np.int64)
    sorted_hashes = hashes[order]
    return (
        order
        if (sorted_hashes[1:] >= sorted_hashes[:-1]).all()
        else np.argsort(hashes, kind="stable")
    )
