"""Compute longest previous factors (LPF) from a depth-limited suffix array.

Among the suffixes that start before a given suffix, the one with the longest common prefix is its previous or next
smaller value in the suffix array (Crochemore and Ilie, "Computing longest previous factor in linear time and
applications", 2008).
"""

import numpy as np

from shoptrail.llm import arrays


def longest_previous_factors(
    data: np.ndarray, starts: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each suffix's longest common prefix length with an earlier suffix, and that suffix's index in ``starts``.

    ``starts`` must be ascending. Lengths are capped at ``depth``, and every suffix must be at least that long.
    """
    levels = _prefix_ranks(np.concatenate([data, np.zeros(2 * depth, np.uint8)]), depth)
    max_width, ranks = levels[-1]
    suffix_array = _stable_argsort(
        ranks[starts] * (ranks.max() + 1) + ranks[starts + depth - max_width]
    )
    suffix_starts = starts[suffix_array]

    lengths = np.zeros(len(starts), np.int64)
    sources = np.zeros(len(starts), np.int64)
    for neighbours in arrays.nearest_smaller(suffix_array):
        candidates = suffix_array.take(neighbours, mode="clip")
        lcp = np.minimum(
            _common_prefix_lengths(levels, suffix_starts, starts[candidates]), depth
        )
        is_longer = (candidates < suffix_array) & (lcp > lengths[suffix_array])
        lengths[suffix_array[is_longer]], sources[suffix_array[is_longer]] = (
            lcp[is_longer],
            candidates[is_longer],
        )
    return lengths, sources


def _prefix_ranks(data: np.ndarray, depth: int) -> list[tuple[int, np.ndarray]]:
    """Rank suffixes by prefix doubling, returning ``(width, ranks)`` for each power-of-two width up to ``depth``."""
    levels = [(1, data.astype(np.int64))]
    while 2 * levels[-1][0] <= depth:
        width, ranks = levels[-1]
        next_ranks = ranks * (ranks.max() + 1)
        next_ranks[:-width] += ranks[width:]
        if next_ranks.max() >= len(data):
            order = _stable_argsort(next_ranks)
            sorted_ranks = next_ranks[order]
            next_ranks[order] = np.cumsum(
                np.diff(sorted_ranks, prepend=sorted_ranks[0]) > 0
            )
        levels.append((2 * width, next_ranks))
    return levels


def _stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return a stable ``argsort``. If key and index pack into 64 bits, use a plain sort (several times faster)."""
    index_bits = len(keys).bit_length()
    if int(keys.max(initial=0)).bit_length() + index_bits > 64:
        return np.argsort(keys, kind="stable")
    packed = keys.view(np.uint64) << index_bits | np.arange(len(keys), dtype=np.uint64)
    packed.sort()
    return (packed & ((1 << index_bits) - 1)).view(np.int64)


def _common_prefix_lengths(
    levels: list[tuple[int, np.ndarray]], left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    lengths = np.zeros(len(left), np.int64)
    for width, ranks in reversed(levels):
        lengths += width * (ranks[left + lengths] == ranks[right + lengths])
    return lengths
