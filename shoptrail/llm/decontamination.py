"""Detect benchmark passages in a corpus, including edited or reformatted copies.

By the q-gram lemma, a text within ``k`` edits of a passage of ``m`` characters shares at least ``m + 1 - q(k + 1)``
of its q-grams, all on ``k + 1`` adjacent diagonals. Shared q-grams are counted in every such band, and the few bands
that reach the threshold are verified by banded alignment (Rasmussen, Stoye and Myers, "Efficient q-gram filters for
finding all epsilon-matches over a given length", 2006). The filter has no false negatives, and the corpus is not
shuffled.

The same holds for every window of ``WINDOW_CHARS`` at any offset in an item, so excerpts of that length are found too.
"""

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import length, md5

from shoptrail.functions import named
from shoptrail.llm import arrays, texts
from shoptrail.llm.postings import materialize_for_skew_join
from shoptrail.sources.scratch import save_scratch_table

ERROR_RATE = 0.1
PASSAGE_CHARS = 200
MIN_CHARS = 20

# The shortest excerpt of a longer item that counts as a leak.
WINDOW_CHARS = 80

# The benchmark is broadcast and searched in blocks of about this many characters.
BLOCK_CHARS = 4_000_000

LONGEST_GRAM = 8
SHORT_GRAM = 4
SCAN_CHARS = 1 << 18
HITS_IN_MEMORY = 1 << 21
BANDS_IN_MEMORY = 1 << 12

# Bands that begin within this many diagonals of each other are verified together.
BAND_STEP = 8

_PASSAGE_KEYS = ("item_id", "n_passages", "number", "whole")
_PASSAGE = "item_id bigint, n_passages int, number int, whole boolean"
_FOUND = f"doc_id bigint, text_md5 string, {_PASSAGE}, edits int"


def normalize(text: str) -> str:
    """Lowercase and trim the text, collapsing whitespace to single spaces."""
    return " ".join(text.lower().split())


class PassageIndex:
    """Inverted index of q-gram positions in passages, each with its own maximum edit distance (budget).

    A passage matches if any of its sliding windows does. ``windows`` gives the window length for each passage and
    defaults to the full passage length.
    """

    def __init__(
        self,
        passages: list[str],
        max_edits: list[int],
        q: int,
        windows: list[int] | None = None,
    ):
        self._gram, self._budgets = q, np.array(max_edits)
        self._lengths = np.array([len(passage) for passage in passages])
        self._windows = self._lengths if windows is None else np.array(windows)
        self._needed = self._windows + 1 - q * (self._budgets + 1)
        self._codes, self._bounds = texts.code_points(
            "".join(passages)
        ), arrays.sizes_to_offsets(self._lengths)
        self._longest, self._slack = int(self._lengths.max()), int(self._budgets.max())
        self.band_width = 2 * self._slack + BAND_STEP
        self._slot_bits = min(24, (16 * len(self._codes)).bit_length())

        counts = self._lengths - q + 1
        slots = self._slots(self._codes)[arrays.ranges(self._bounds[:-1], counts)]
        # Adding a text position to an entry gives the passage id in the high 32 bits and the diagonal in the low 32.
        entries = (
            (arrays.parent_indices(arrays.sizes_to_offsets(counts)) << 32)
            + self._longest
            - arrays.ranges(0, counts)
        )
        self._entries = entries[np.argsort(slots)]
        sizes = np.bincount(slots, minlength=1 << self._slot_bits)
        self._occupied = sizes > 0
        self._slot_bounds = arrays.sizes_to_offsets(sizes).astype(np.int32)

    def _slots(self, codes: np.ndarray) -> np.ndarray:
        """Hash each q-gram to a slot. Collisions only add false positives to the filter."""
        hashes = texts.sliding_uint64(codes.astype(np.uint8)) << (64 - 8 * self._gram)
        hashes ^= hashes >> 32
        hashes *= arrays.GOLDEN_GAMMA
        hashes >>= 64 - self._slot_bits
        return hashes.view(np.int64)

    def bands(self, codes: np.ndarray, offset: int = 0) -> np.ndarray:
        """Return a (passage id, text position) row for each candidate band with enough q-gram hits."""
        overlap = self._longest + self._slack
        can_split = len(codes) > 4 * overlap
        if len(codes) <= SCAN_CHARS or not can_split:
            slots = self._slots(codes)
            positions = np.flatnonzero(self._occupied.take(slots))
            slots = slots[positions]
            starts = self._slot_bounds.take(slots)
            counts = self._slot_bounds.take(slots + 1) - starts
            if counts.sum() <= HITS_IN_MEMORY or not can_split:
                hits = self._entries.take(arrays.ranges(starts, counts)) + np.repeat(
                    positions, counts
                )
                return self._full_bands(np.sort(hits)) + [0, offset]
        mid = len(codes) // 2
        return np.concatenate(
            [
                self.bands(codes[: mid + overlap], offset),
                self.bands(codes[mid:], offset + mid),
            ]
        )

    def _full_bands(self, hits: np.ndarray) -> np.ndarray:
        """Check the band starting at each hit and return those that meet the q-gram lemma threshold."""
        min_lag = int(self._needed.min()) - 1
        first = np.flatnonzero(
            hits[min_lag:] - hits[: max(0, len(hits) - min_lag)] <= self._slack
        )
        passage_ids = hits[first] >> 32
        last = first + self._needed[passage_ids] - 1
        is_candidate = (last < len(hits)) & (
            hits.take(last, mode="clip") - hits[first] <= self._budgets[passage_ids]
        )
        bands = arrays.distinct(hits[first[is_candidate]] // BAND_STEP * BAND_STEP)
        return np.column_stack([bands >> 32, (bands & 0xFFFFFFFF) - self._longest])

    def matches(self, codes: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """Yield (passage id, window midpoint in the text, edit distance) for the best matches in each band."""
        bands = self.bands(codes)
        for start in range(0, len(bands), BANDS_IN_MEMORY):
            passage_ids, positions = bands[start : start + BANDS_IN_MEMORY].T
            lower_bounds = self._least_edits(codes, passage_ids, positions)
            band_ids, offsets = np.nonzero(
                lower_bounds <= self._budgets[passage_ids, None]
            )
            # Windows at consecutive offsets belong to the same document, so only the best in each run is needed.
            run_offsets = arrays.run_offsets(
                (band_ids << 32) + offsets - np.arange(len(band_ids))
            )
            run_ids = arrays.parent_indices(run_offsets)
            lower_bounds = lower_bounds[band_ids, offsets]
            passage_ids = passage_ids[band_ids]
            positions = positions[band_ids] + offsets
            best = self._budgets[passage_ids[run_offsets[:-1]]] + 1
            is_top_candidate = np.zeros(len(band_ids), dtype=bool)
            is_top_candidate[np.lexsort((lower_bounds, run_ids))[run_offsets[:-1]]] = (
                True
            )
            for mask in (is_top_candidate, ~is_top_candidate):
                pending = np.flatnonzero(mask & (lower_bounds < best[run_ids]))
                for batch_start in range(0, len(pending), BANDS_IN_MEMORY):
                    idx = pending[batch_start : batch_start + BANDS_IN_MEMORY]
                    edits = self._align(
                        codes,
                        passage_ids[idx],
                        offsets[idx],
                        positions[idx],
                        best[run_ids[idx]] - 1,
                    )
                    matched = idx[edits >= 0]
                    edits = edits[edits >= 0]
                    np.minimum.at(best, run_ids[matched], edits)
                    midpoints = (
                        positions[matched] + self._windows[passage_ids[matched]] // 2
                    )
                    yield from zip(
                        passage_ids[matched].tolist(),
                        midpoints.tolist(),
                        edits.tolist(),
                    )

    def _least_edits(
        self, codes: np.ndarray, passage_ids: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        """Return an edit distance lower bound for each band and window offset, based on unmatched short q-grams."""
        q = min(SHORT_GRAM, self._gram)
        lengths = self._lengths[passage_ids]
        windows = self._windows[passage_ids]
        max_length = int(lengths.max())
        steps = np.arange(max_length + self.band_width)[:, None]
        passage_codes = self._codes.take(
            self._bounds[passage_ids] + steps[:max_length], mode="clip"
        ).astype(np.uint8)
        text_codes = codes.take(positions - self._slack + steps, mode="clip").astype(
            np.uint8
        )
        matched = np.zeros((max_length - q + 1, len(passage_ids)), dtype=bool)
        for diagonal in range(self.band_width):
            matched |= arrays.sliding_minimum(
                passage_codes == text_codes[diagonal : diagonal + max_length], q
            )
        cumulative_misses = np.zeros((len(passage_ids), len(matched) + 1), np.int32)
        np.cumsum(~matched.T, axis=1, out=cumulative_misses[:, 1:])
        offsets = np.arange((lengths - windows).max() + 1)
        ends = np.minimum(offsets + (windows - q + 1)[:, None], len(matched))
        window_misses = (
            np.take_along_axis(cumulative_misses, ends, axis=1)
            - cumulative_misses[:, : len(offsets)]
        )
        return np.where(
            offsets <= (lengths - windows)[:, None],
            -(-window_misses // q),
            self._slack + 1,
        )

    def _align(
        self,
        codes: np.ndarray,
        passage_ids: np.ndarray,
        offsets: np.ndarray,
        positions: np.ndarray,
        max_edits: np.ndarray,
    ) -> np.ndarray:
        """Compute each window's edit distance by banded dynamic programming, or -1 if it exceeds ``max_edits``."""
        diagonals = np.arange(self.band_width, dtype=np.int32)[:, None]
        costs = np.zeros((self.band_width, len(passage_ids)), np.int32)
        starts = self._bounds[passage_ids] + offsets
        lengths = self._windows[passage_ids]
        result = np.full(len(passage_ids), -1)
        active = np.arange(len(passage_ids))
        for row in range(self._longest):
            text_codes = codes.take(
                positions[active] + (row - self._slack) + diagonals, mode="clip"
            )
            prev_costs = costs
            costs = costs + (text_codes != self._codes[starts[active] + row])
            np.minimum(costs[:-1], prev_costs[1:] + 1, out=costs[:-1])
            costs = np.minimum.accumulate(costs - diagonals) + diagonals

            edits = costs.min(axis=0)
            within_limit = edits <= max_edits[active]
            finished = lengths[active] == row + 1
            if not (still_active := within_limit & ~finished).all():
                result[active[within_limit & finished]] = edits[within_limit & finished]
                active = active[still_active]
                costs = costs[:, still_active]
                if not len(active):
                    break
        return result


def split_passages(
    benchmark: DataFrame,
    error_rate: float = ERROR_RATE,
    passage_chars: int = PASSAGE_CHARS,
    min_chars: int = MIN_CHARS,
    window_chars: int = WINDOW_CHARS,
) -> DataFrame:
    """Split each distinct item evenly into passages of at most ``passage_chars``, for full and partial matching.

    A row matches if any substring of ``window`` characters occurs within ``budget`` edits. The partial-match row
    (``whole`` is false) spans all of the item's windows of ``window_chars`` whose midpoint is in the passage, so an
    excerpt may start and end anywhere. ``gram`` is the largest q for which the lemma still guarantees a shared q-gram.
    """
    if not 0 <= error_rate < 1 or min(min_chars, window_chars) < 1:
        raise ValueError(
            "error_rate must be at least 0 and below 1, and min_chars and window_chars at least 1"
        )

    def build_pattern(passage: str, window: int) -> tuple[str, int, int, int]:
        max_edits = int(window * error_rate)
        return passage, window, max_edits, min(LONGEST_GRAM, window // (max_edits + 1))

    def split_batch(batch: pa.RecordBatch) -> Iterator[dict]:
        rows = []
        for item_id, text in zip(
            batch["item_id"].to_pylist(), map(normalize, batch["text"].to_pylist())
        ):
            num_passages = (
                -(-len(text) // passage_chars) if len(text) >= min_chars else 0
            )
            for passage_idx in range(num_passages):
                start = len(text) * passage_idx // num_passages
                end = len(text) * (passage_idx + 1) // num_passages
                rows.append(
                    (
                        item_id,
                        num_passages,
                        passage_idx,
                        True,
                        *build_pattern(text[start:end], end - start),
                    )
                )
                context = text[
                    max(0, start - window_chars // 2) : end + (window_chars - 1) // 2
                ]
                if len(context) >= window_chars:
                    rows.append(
                        (
                            item_id,
                            num_passages,
                            passage_idx,
                            False,
                            *build_pattern(context, window_chars),
                        )
                    )
        if rows:
            yield dict(
                zip((*_PASSAGE_KEYS, "passage", "window", "budget", "gram"), zip(*rows))
            )

    items = (
        benchmark.where("text IS NOT NULL")
        .selectExpr("bigint(item_id) AS item_id", "text")
        .distinct()
    )
    return texts.map_slices(
        items,
        split_batch,
        f"{_PASSAGE}, passage string, window int, budget int, gram int",
    )


def find_leaks(
    documents: DataFrame, passages: DataFrame, block_chars: int = BLOCK_CHARS
) -> DataFrame:
    """Return one row per document and benchmark item where a passage or window matches within its edit budget.

    ``passages`` comes from :func:`split_passages`, which excludes null items and those too short to indicate a leak.
    Output columns are ``doc_id``, ``text_md5``, ``item_id``, ``n_passages`` (in the item), ``n_found`` (passages
    matched) and ``edits`` (the sum of their minimum edit distances). A passage with no full match uses its best
    window. Null ids are preserved, and rows with the same id and text are deduplicated.
    """
    passages = save_scratch_table(passages, "benchmark-passages")
    corpus = texts.select_id_and_text(documents)
    scans = [corpus.sparkSession.createDataFrame([], _FOUND)]
    for q, total_chars in sorted(
        passages.groupBy("gram").agg(F.sum(length("passage"))).collect()
    ):
        num_blocks = -(-total_chars // block_chars)
        for block in range(num_blocks):
            block_df = passages.where(
                f"gram = {q} AND pmod(xxhash64(item_id, number, passage), {num_blocks}) = {block}"
            )
            if len(table := block_df.toArrow()):
                scans.append(_scan(corpus, table, q))

    keys = ["doc_id", "text_md5", "item_id", "n_passages"]
    min_edits = named(edits="coalesce(min(if(whole, edits, null)), min(edits))")
    best_matches = (
        reduce(DataFrame.union, scans).groupBy(*keys, "number").agg(*min_edits)
    )
    return best_matches.groupBy(*keys).agg(
        *named(n_found="count(*)", edits="sum(edits)")
    )


def _scan(corpus: DataFrame, block: pa.Table, q: int) -> DataFrame:
    broadcast_block = corpus.sparkSession.sparkContext.broadcast(block)

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        passages = broadcast_block.value
        patterns, max_edits, windows = (
            passages[name].to_pylist() for name in ("passage", "budget", "window")
        )
        index = PassageIndex(patterns, max_edits, q, windows)
        # Prevent matches across documents: passages contain no newlines, and no band can span this much padding.
        padding = "\n" * (2 * index.band_width)
        for batch in batches:
            raw_texts = batch["text"].to_pylist()
            padded = [f"{padding}{normalize(text)}{padding}" for text in raw_texts]
            if matches := list(index.matches(texts.code_points("".join(padded)))):
                passage_ids, positions, edits = np.array(matches).T
                row_indices = np.searchsorted(
                    np.cumsum([len(text) for text in padded]), positions, "right"
                )
                yield {
                    "doc_id": batch["doc_id"].take(row_indices),
                    "text_md5": _md5_digests(raw_texts, row_indices.tolist()),
                    "edits": edits,
                    **{
                        name: passages[name].take(passage_ids).combine_chunks()
                        for name in _PASSAGE_KEYS
                    },
                }

    return texts.map_partitions(corpus, search_partition, _FOUND, 4 * texts.SLICE_BYTES)


def _md5_digests(raw_texts: list[str], row_indices: list[int]) -> list[str]:
    digests = {
        idx: hashlib.md5(raw_texts[idx].encode(), usedforsecurity=False).hexdigest()
        for idx in set(row_indices)
    }
    return [digests[idx] for idx in row_indices]


def drop_leaks(documents: DataFrame, leaks: DataFrame) -> DataFrame:
    """Drop documents whose text hash appears in ``leaks``, leaving the remaining rows unchanged."""
    leaked_hashes = materialize_for_skew_join(leaks.select("text_md5").distinct())
    return documents.join(
        leaked_hashes, md5(documents["text"]) == leaked_hashes["text_md5"], "left_anti"
    )
