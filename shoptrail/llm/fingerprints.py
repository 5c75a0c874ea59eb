"""Text fingerprints whose Hamming distance approximates edit distance (CGK embedding).

A random walk scans a text and emits the current character at every step; shared random bits, one per step and
character, decide whether it advances. Two walks misaligned by an insertion quickly realign, so a small number of
edits changes few of the emitted characters (Chakraborty, Goldenberg and Koucký, "Streaming algorithms for
embedding and computing edit distance in the low distance regime", 2016). A fingerprint samples steps uniformly from
several walks. LSH banding of the samples yields candidates, which are verified (Zhang and Zhang, "EmbedJoin", 2017).

Walks diverge under many edits, so MinHash bands over q-grams, sized to the edit threshold, find the remaining pairs.
"""

import math
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, arrow_udf, coalesce, expr, lit, unhex

from shoptrail.functions import named
from shoptrail.llm import arrays, linking, postings, texts
from shoptrail.sources.scratch import save_scratch_table

NUM_WALKS = 3
SAMPLES_PER_WALK = 48
MAX_EDITS = 32

# Q-grams are sized so that the allowed edits change at most a quarter of them, giving a Jaccard similarity >= 3/5.
FALSE_NEGATIVE_RATE = 1e-4
GRAMS_PER_BAND = 3
GRAM_BANDS = math.ceil(math.log(FALSE_NEGATIVE_RATE, 1 - (3 / 5) ** GRAMS_PER_BAND))
MIN_GRAM_SIZE = 4

# The random bits repeat after this many steps, which far exceeds the drift between the walks of two similar texts.
PERIOD = 1024

SLICE_BYTES = 16 << 20
CHARACTERS_IN_MEMORY = 1 << 22
CELLS_IN_CACHE = 1 << 16


class EditEmbedding:
    """CGK embedding with fixed seeds, so every task uses the same random walks and sampled steps."""

    def __init__(self):
        moves = (
            (arrays.random_uint64(NUM_WALKS * PERIOD * 256, seed=3) >> 63)
            .astype(bool)
            .reshape(NUM_WALKS, PERIOD, 256)
        )
        # Dwell time: the number of steps a walk spends on a character, given the step at which it arrives.
        dwell_times = np.ones(moves.shape, np.uint8)
        waiting = ~moves
        while waiting.any():
            dwell_times += waiting
            waiting &= np.roll(waiting, -1, axis=1)
        walk, step, _ = np.indices(moves.shape, sparse=True)
        self._stays = dwell_times.ravel()
        self._next_state = (
            (walk * PERIOD + (step + dwell_times) % PERIOD) << 8
        ).ravel()

        # Each sample has an increasing sequence of steps and uses the last one the walk reaches. This is uniform for
        # any walk length, and walks of similar length usually agree on it (Lamping and Veach's jump consistent hash).
        draws = (
            (arrays.random_uint64(64 * NUM_WALKS * SAMPLES_PER_WALK, seed=4) >> 11) + 1
        ) / 2.0**53
        steps = [np.zeros(NUM_WALKS * SAMPLES_PER_WALK)]
        for draw in draws.reshape(64, -1):
            steps.append(np.minimum(np.floor((steps[-1] + 1) / draw), 2.0**52))
        self._rising_steps = np.array(steps, np.int64).T.reshape(
            NUM_WALKS, SAMPLES_PER_WALK, -1
        )

    def fingerprints(self, strings: Sequence[str]) -> np.ndarray:
        """Return one row per text, with one byte per sample. Empty texts map to all zeros."""
        distinct = sorted(set(strings), key=len, reverse=True)
        signatures = np.zeros((len(distinct), NUM_WALKS * SAMPLES_PER_WALK), np.uint8)
        start = 0
        neg_lengths = np.array([-len(text) for text in distinct])
        while start < len(distinct) and (max_length := len(distinct[start])):
            end = min(
                np.searchsorted(neg_lengths, -max_length / 2),
                start + max(1, CHARACTERS_IN_MEMORY // max_length),
            )
            signatures[start:end], start = self._walk_together(distinct[start:end]), end
        row_by_text = {text: row for row, text in enumerate(distinct)}
        return signatures[[row_by_text[text] for text in strings]]

    def _walk_together(self, strings: list[str]) -> np.ndarray:
        """Compute fingerprints for a batch of texts of similar length. The longest text must come first."""
        symbols = np.zeros((len(strings), len(strings[0])), np.uint8)
        for row, text in zip(symbols, strings):
            codes = texts.code_points(text)
            row[: len(text)] = (codes ^ codes >> 8 ^ codes >> 16).astype(np.uint8)

        rows = np.arange(len(strings))
        lengths = np.array([len(text) for text in strings])
        samples = []
        for dwell_times, jump_sequences in zip(self.stays(symbols), self._rising_steps):
            step_offsets = arrays.sizes_to_offsets(dwell_times.ravel())
            starts = step_offsets[rows * symbols.shape[1]]
            walk_lengths = step_offsets[rows * symbols.shape[1] + lengths] - starts
            steps = np.column_stack(
                [
                    jumps[np.searchsorted(jumps, walk_lengths) - 1]
                    for jumps in jump_sequences
                ]
            )
            emitted = symbols.ravel()[
                np.searchsorted(step_offsets, starts[:, None] + steps, "right") - 1
            ]
            samples.append(
                arrays.mix64(steps.view(np.uint64) + arrays.GOLDEN_GAMMA).astype(
                    np.uint8
                )
                ^ emitted
            )
        return np.hstack(samples)

    def stays(self, symbols: np.ndarray) -> np.ndarray:
        """Return the dwell time, in steps, for each walk, text and character."""
        n_texts, length = symbols.shape
        result = np.empty((NUM_WALKS, n_texts, length), np.uint8)
        state = np.repeat(np.arange(NUM_WALKS) * PERIOD << 8, n_texts)
        stride = max(1, CELLS_IN_CACHE // len(state))
        for start in range(0, length, stride):
            indices = np.tile(symbols[:, start : start + stride].T, NUM_WALKS).astype(
                np.int64, order="C"
            )
            for char_indices in indices:
                char_indices += state
                state = self._next_state[char_indices]
            result[:, :, start : start + stride] = self._stays.take(indices).T.reshape(
                NUM_WALKS, n_texts, -1
            )
        return result


def compare_fingerprints(*columns: Column | str) -> Column:
    """Return a struct of the texts' hex ``fingerprints`` and their ``likeness`` (similarity) to the first text.

    Similarity is the fraction of matching samples, from 0 to 1. Null texts are treated as empty, and identical texts
    have identical fingerprints.
    """

    @arrow_udf("fingerprints array<string>, likeness array<double>")
    def compare_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        embedding = EditEmbedding()
        for batch in batches:
            flat = batch.flatten()
            chunks = [
                embedding.fingerprints(flat[chunk].to_pylist())
                for chunk in texts.iter_slices(flat, SLICE_BYTES)
            ]
            signatures = np.concatenate(chunks).reshape(len(batch), len(columns), -1)
            hex_values = [
                [samples.tobytes().hex() for samples in row] for row in signatures
            ]
            similarity = (signatures == signatures[:, :1]).mean(axis=2).tolist()
            yield pa.StructArray.from_arrays(
                [pa.array(hex_values), pa.array(similarity)],
                ["fingerprints", "likeness"],
            )

    return compare_batches.asNondeterministic()(
        array(*(coalesce(column, lit("")) for column in columns))
    )


def is_within_edit_distance(
    left: np.ndarray, right: np.ndarray, max_edits: int
) -> bool:
    """Check whether the edit distance is at most ``max_edits``, using the furthest-reaching path on each diagonal."""
    furthest = {0: -1}
    for edits in range(max_edits + 1):
        previous, furthest = furthest, {}
        for diagonal in range(max(-edits, -len(left)), min(edits, len(right)) + 1):
            starts = (
                previous.get(diagonal, -2) + 1,
                previous.get(diagonal + 1, -2) + 1,
                previous.get(diagonal - 1, -2),
            )
            end = min(len(left), len(right) - diagonal)
            pos, stride = min(max(starts), end), 16
            while pos < end and left[pos] == right[pos + diagonal]:
                stop = min(pos + stride, end)
                mismatches = left[pos:stop] != right[pos + diagonal : stop + diagonal]
                pos = pos + int(mismatches.argmax()) if mismatches.any() else stop
                stride = 8 * stride
            furthest[diagonal] = pos
        if furthest.get(len(right) - len(left)) == len(left):
            return True
    return False


class EditComparer:
    """Verifies candidate pairs by exact edit distance."""

    def __init__(self, column: pa.Array, max_edits: int):
        self._codes = [texts.code_points(text) for text in column.to_pylist()]
        self._max_edits = max_edits
        self._tallies = np.array(
            [np.bincount(codes & 63, minlength=64) for codes in self._codes]
        )

    def shortlist(self, probe: int, candidates: np.ndarray) -> np.ndarray:
        """Filter and rank candidates by character histogram: an edit adds and removes at most one character each."""
        count_diffs = self._tallies[candidates] - self._tallies[probe]
        min_edits = (
            np.abs(count_diffs).sum(axis=1) + np.abs(count_diffs.sum(axis=1))
        ) // 2
        return candidates[
            np.argsort(min_edits)[: np.count_nonzero(min_edits <= self._max_edits)]
        ]

    def confirm(self, probe: int, candidates: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the candidates within ``max_edits`` of the probe."""
        query = self._codes[probe]
        if 4 * len(query) < len(candidates) * self._max_edits**2:
            chunks = np.array_split(
                candidates,
                -(
                    -len(candidates)
                    * (len(query) + 2 * self._max_edits)
                    // CHARACTERS_IN_MEMORY
                ),
            )
            return np.concatenate(
                [self._confirm_together(query, chunk) for chunk in chunks]
            )
        return np.array(
            [
                is_within_edit_distance(query, self._codes[idx], self._max_edits)
                for idx in candidates
            ]
        )

    def _confirm_together(
        self, query: np.ndarray, candidates: np.ndarray
    ) -> np.ndarray:
        """Verify all candidates with a vectorized banded edit distance, which is faster for many short texts."""
        max_edits = self._max_edits
        lengths = np.array([len(self._codes[idx]) for idx in candidates], np.int64)
        padded = np.full((len(query) + 2 * max_edits, len(candidates)), -1, np.int32)
        for column, idx in zip(padded.T, candidates):
            column[max_edits : max_edits + len(self._codes[idx])] = self._codes[idx][
                : len(query) + max_edits
            ]
        diagonals = np.arange(-max_edits, max_edits + 1, dtype=np.int32)[:, None]
        costs = np.repeat(
            np.where(diagonals < 0, max_edits + 1, diagonals), len(candidates), axis=1
        )
        for row, code in enumerate(query.tolist()):
            prev_costs = costs
            costs = costs + (padded[row : row + len(diagonals)] != code)
            np.minimum(costs[:-1], prev_costs[1:] + 1, out=costs[:-1])
            costs = np.minimum.accumulate(costs - diagonals) + diagonals
            if not (costs <= max_edits).any():
                break
        return ((costs <= max_edits) & (diagonals == lengths - len(query))).any(axis=0)


def gram_keys(text: str, max_edits: int) -> np.ndarray:
    """Return LSH keys. Two texts within ``max_edits`` share none with probability at most ``FALSE_NEGATIVE_RATE``.

    The shorter text of a pair determines the q-gram size. Texts too short for selective q-grams are keyed by length.
    """
    keys, gram_sizes = [], set()
    for length in (max(0, len(text) - max_edits), len(text)):
        if (max_gram_size := length // (4 * max_edits + 1)) >= MIN_GRAM_SIZE:
            gram_sizes.add(1 << max_gram_size.bit_length() - 1)
        if len(text) - max_edits < MIN_GRAM_SIZE * (4 * max_edits + 1):
            keys.append(
                arrays.mix64(np.array([1 + length // (max_edits + 1)], np.uint64))
            )
    multipliers = arrays.random_uint64(GRAM_BANDS * GRAMS_PER_BAND, seed=6)[:, None] | 1
    for gram_size in sorted(gram_sizes):
        hashes = np.sort(
            arrays.sliding_hash(
                arrays.mix64(texts.code_points(text).astype(np.uint64)), gram_size
            )
        )
        # Treat each occurrence of a q-gram as a distinct element, so that the bound also holds for repetitive texts.
        hashes = arrays.mix64(
            hashes
            + arrays.ranges(0, np.diff(arrays.run_offsets(hashes))).view(np.uint64)
        )
        chunks = np.array_split(
            hashes, -(-hashes.size * multipliers.size // CELLS_IN_CACHE)
        )
        minhashes = np.min(
            [(multipliers * chunk).min(axis=1) for chunk in chunks], axis=0
        )
        keys.append(arrays.mix64(minhashes).reshape(GRAM_BANDS, -1).sum(axis=1))
    return arrays.distinct(np.concatenate(keys))


def group_by_edit_distance(
    documents: DataFrame, max_edits: int = MAX_EDITS
) -> DataFrame:
    """Cluster documents into connected components, linking texts that are within ``max_edits`` of each other.

    Returns each row's ``doc_id`` and ``component_id``, the smallest id in its component.

    Every edge is verified, and identical texts are always linked. Other pairs become candidates if they share a band
    of eight samples or one of their :func:`gram_keys`, so each is missed with probability at most
    ``FALSE_NEGATIVE_RATE``. Empty texts and rows with a null id are never linked. Rows that share an id are one node.
    """
    corpus = texts.with_doc_key(documents)
    valid_docs = corpus.where("doc_id IS NOT NULL AND text != ''")
    digest = expr("unhex(sha2(text, 256)) AS digest")
    signatures = valid_docs.select(
        "doc_id",
        "doc_key",
        digest,
        unhex(compare_fingerprints("text")["fingerprints"][0]).alias("samples"),
    )
    signatures = save_scratch_table(signatures, "fingerprints")
    deduped = signatures.groupBy("digest").agg(
        *named(first="min(struct(doc_id, doc_key))", samples="first(samples)")
    )
    deduped = save_scratch_table(
        deduped.select("digest", "first.*", "samples"), "distinct-texts"
    )

    def emit_band_postings(batch: pa.RecordBatch) -> Iterator[dict]:
        bands = (
            texts.as_bytes(batch["samples"])[0]
            .copy()
            .view(np.uint64)
            .reshape(len(batch), -1)
        )
        keys = (
            (bands ^ arrays.random_uint64(bands.shape[1], seed=5))
            .ravel()
            .view(np.int64)
        )
        doc_keys = np.repeat(batch["doc_key"].to_numpy(), bands.shape[1])
        yield {
            "key": keys,
            "doc_key": doc_keys,
            "repeat": postings.rank_local_duplicates(keys),
        }

    def emit_gram_postings(batch: pa.RecordBatch) -> Iterator[dict]:
        row_keys = [gram_keys(text, max_edits) for text in batch["text"].to_pylist()]
        keys = np.concatenate(row_keys).view(np.int64)
        doc_keys = np.repeat(batch["doc_key"].to_numpy(), list(map(len, row_keys)))
        yield {
            "key": keys,
            "doc_key": doc_keys,
            "repeat": postings.rank_local_duplicates(keys),
        }

    schema = "key bigint, doc_key bigint, repeat int"
    canonical_docs = postings.ensure_deterministic_order(
        valid_docs.join(deduped.select("doc_key"), "doc_key", "left_semi")
    )
    index = texts.map_slices(deduped, emit_band_postings, schema, column="samples")
    index = index.union(texts.map_slices(canonical_docs, emit_gram_postings, schema))
    posting_lists = save_scratch_table(
        postings.recurring(index).withColumn("rank", lit(0)), "bands"
    )
    fuzzy_edges = linking.build_verified_edges(
        posting_lists, valid_docs, partial(EditComparer, max_edits=max_edits)
    )
    exact_edges = signatures.selectExpr("digest", "doc_id AS a").join(
        deduped.selectExpr("digest", "doc_id AS b"), "digest"
    )
    clustered = corpus.join(
        linking.assign_component_ids(fuzzy_edges.union(exact_edges.drop("digest"))),
        "doc_id",
        "left",
    )
    return clustered.selectExpr(
        "doc_id", "coalesce(component_id, doc_id) AS component_id"
    )
