"""Re-Pair compression of one shard of token ids (Larsson and Moffat, "Off-line dictionary-based compression", 2000).

Frequent pairs of adjacent symbols are iteratively replaced by new symbols. Each pass replaces all pairs that meet a
decreasing frequency threshold, resolving overlaps in favour of the more frequent pair, so a shard needs about ten
passes instead of one per rule.
"""

from dataclasses import dataclass

import numpy as np

from shoptrail.llm import arrays

# Storing a rule costs about four symbols, so replacing a rarer pair saves no space.
MIN_PAIR_COUNT = 5

# The frequency threshold is divided by this factor on each pass.
PASS_SPREAD = 4

# Once the threshold reaches its minimum, passes continue while they shorten the sequence by at least this fraction.
MIN_GAIN = 0.01


@dataclass(frozen=True)
class Grammar:
    """Re-Pair grammar. Symbol ``s`` is the id ``terminals[s]`` or, if nonterminal, ``rules[s - len(terminals)]``."""

    terminals: np.ndarray
    rules: np.ndarray
    rule_lengths: np.ndarray
    """Number of token ids each rule expands to."""
    sequence: np.ndarray

    def expand(self, start: int, stop: int) -> np.ndarray:
        """Decode the token ids in ``[start, stop)``, expanding only the symbols that overlap that range."""
        lengths = np.concatenate(
            [np.ones(len(self.terminals), np.int64), self.rule_lengths]
        )
        offsets = arrays.sizes_to_offsets(lengths[self.sequence])
        first = np.searchsorted(offsets, start, "right") - 1
        last = np.searchsorted(offsets, stop)
        positions = offsets[first:last] - offsets[first]
        symbols = self.sequence[first:last]
        expanded = np.zeros(offsets[last] - offsets[first], self.sequence.dtype)
        while len(symbols):
            expanded[positions] = symbols
            nonterminals = np.flatnonzero(symbols >= len(self.terminals))
            positions, (left, right) = (
                positions[nonterminals],
                self.rules[
                    symbols[nonterminals].astype(np.int64) - len(self.terminals)
                ].T,
            )
            positions = np.concatenate([positions, positions + lengths[left]])
            symbols = np.concatenate([left, right])
        return self.terminals[expanded[start - offsets[first] : stop - offsets[first]]]


def symbol_dtype(count: int) -> np.dtype:
    """Return the narrower of uint16 and uint32 that can represent ``count`` symbols."""
    return np.dtype("<u2" if count <= 1 << 16 else "<u4")


def compress(token_ids: np.ndarray, min_count: int = MIN_PAIR_COUNT) -> Grammar:
    """Compress token ids into a grammar, with rules for pairs that occur at least ``min_count`` times."""
    present = np.bincount(token_ids) > 0
    terminals = np.flatnonzero(present).astype("<u4")
    sequence = (np.cumsum(present) - 1).astype(symbol_dtype(len(terminals)))[token_ids]
    rules = np.zeros((0, 2), np.int64)
    lengths = np.ones(len(terminals), np.int64)
    threshold = max(min_count, len(token_ids) >> 8)
    gain = 1.0
    while threshold > min_count or gain >= MIN_GAIN:
        threshold = max(min_count, threshold // PASS_SPREAD)
        bits = 8 * sequence.itemsize
        pairs = sequence[:-1].astype(f"u{2 * sequence.itemsize}") << bits | sequence[1:]
        frequent = _frequent_pairs(pairs, threshold)
        if not len(frequent):
            gain = 0.0
            continue
        positions, ranks = _find_occurrences(pairs, frequent)
        gain = len(positions) / len(sequence)
        used = np.bincount(ranks, minlength=len(frequent)) > 0
        new_rules = np.column_stack(np.divmod(frequent[used], 1 << bits)).astype(
            np.int64
        )

        sequence = sequence.astype(
            symbol_dtype(len(lengths) + len(new_rules)), copy=False
        )
        sequence[positions] = (len(lengths) + np.cumsum(used) - 1)[ranks]
        keep_mask = np.ones(len(sequence), dtype=bool)
        keep_mask[positions + 1] = False
        sequence = sequence.compress(keep_mask)
        rules = np.concatenate([rules, new_rules])
        lengths = np.concatenate([lengths, lengths[new_rules].sum(axis=1)])
    return Grammar(
        terminals,
        rules.astype(sequence.dtype),
        lengths[len(terminals) :].astype("<u4"),
        sequence,
    )


def _frequent_pairs(pairs: np.ndarray, min_count: int) -> np.ndarray:
    """Return the pairs that occur at least ``min_count`` times, in ascending order of frequency."""
    sorted_pairs = np.sort(pairs)
    offsets = arrays.run_offsets(sorted_pairs)
    counts = np.diff(offsets)
    selected = np.flatnonzero(counts >= min_count)
    return sorted_pairs[offsets[selected[np.argsort(counts[selected], kind="stable")]]]


def _find_occurrences(
    pairs: np.ndarray, frequent: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions of non-overlapping frequent pairs and the index of each in ``frequent``."""
    slot_bits = min(24, max(12, (16 * len(frequent)).bit_length()))
    pair_bits = 8 * pairs.itemsize
    multiplier = pairs.dtype.type(int(arrays.GOLDEN_GAMMA) >> (64 - pair_bits) | 1)
    # On a hash collision, keep the most frequent pair and defer the others to a later pass.
    table = np.zeros(1 << slot_bits, np.int32)
    np.maximum.at(
        table,
        frequent * multiplier >> (pair_bits - slot_bits),
        np.arange(len(frequent), dtype=np.int32),
    )
    ranks = table.take(pairs * multiplier >> (pair_bits - slot_bits))
    positions = np.flatnonzero(frequent.take(ranks) == pairs)
    ranks = ranks[positions]

    overlaps = np.flatnonzero(np.diff(positions) == 1)
    rank_diffs = ranks[overlaps] - ranks[overlaps + 1]
    keep_mask = np.ones(len(positions), dtype=bool)
    keep_mask[overlaps[rank_diffs < 0]] = keep_mask[overlaps[rank_diffs > 0] + 1] = (
        False
    )
    # In a run of one symbol, each pair overlaps an identical one, so drop every second pair.
    ties = overlaps[rank_diffs == 0]
    first, last = arrays.find_consecutive_ranges(ties)
    keep_mask[ties[arrays.ranges(0, last - first + 1) % 2 == 0] + 1] = False
    return positions.compress(keep_mask), ranks.compress(keep_mask)
