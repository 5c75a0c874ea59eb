"""Detect near-duplicate passages across documents using compact windows.

For each hash function, the Cartesian tree of a text's shingles has the minimum hash at its root. A node at ``c``
that spans ``l`` to ``r`` is a compact window: every passage from ``l..c`` to ``c..r`` has that node as its min-hash
(Peng, Wang and Deng, "Near-duplicate sequence search at scale for large language model memorization evaluation",
2023). Only the few nodes that span a full passage are indexed. Each window is matched to the earliest window with the
same min-hash, the matched intervals are joined across hash functions, and passages on which enough min-hashes agree
are verified against their shingle sets.

The earliest documents containing a passage's min-hashes may all be unrelated, masking its true source. Passages whose
min-hashes were nearly all seen before are therefore also matched by exact hash, so no exact duplicate is ever missed.
Every unresolved passage is then compared with all distinct earlier windows for each of its min-hashes. A near
duplicate is thus missed only if it shares no min-hash with any of its sources; ``miss_chance`` bounds that probability.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count_if, lit, struct

from shoptrail.functions import named
from shoptrail.llm import arrays, bundles, postings, texts
from shoptrail.sources.scratch import SaveFn, save_scratch_table, temporary_tables
from shoptrail.sources.sizing import limit_batch_size

PAIRS_IN_MEMORY = 1 << 12

# Batch sizes for the source search: query passages per batch, and approximate shingles per array.
PASSAGES_AT_ONCE = 1 << 8
SHINGLES_AT_ONCE = 1 << 16

# The windows of a hot min-hash are split into blocks of about this size, and each block pair is compared in one task.
BLOCK_WINDOWS = 1 << 14

_LOW_HALF = (1 << 32) - 1
_RANGE = ["doc_id", "first", "last"]
_ROLES = ("copy", "source", "hidden")

# Number of fields besides the key, in both window postings and passage postings.
_NUMBERS = 4

PairPredicate = Callable[[np.ndarray, np.ndarray], np.ndarray]


@dataclass(frozen=True)
class PassageConfig:
    """Settings for near-duplicate passage detection.

    ``miss_chance`` is the false-negative probability for a pair exactly at the ``similarity`` threshold.
    Candidate sources that match on ``agreeing`` min-hashes are checked first.
    """

    passage_words: int = 50
    shingle_words: int = 5
    similarity: float = 0.8
    miss_chance: float = 1e-4
    agreeing: int = 2

    def __post_init__(self):
        if not (0 < self.similarity <= 1 and 0 < self.miss_chance < 1):
            raise ValueError(
                "similarity must be above 0 and at most 1, and miss_chance between 0 and 1"
            )
        if not (
            1 <= self.shingle_words <= self.passage_words
            and 1 <= self.agreeing <= self.hashes
        ):
            raise ValueError(
                "A passage must hold a shingle, and from one to all of the hashes must agree"
            )

    @property
    def hashes(self) -> int:
        """Number of min-hashes needed for similar passages to share none with probability at most ``miss_chance``."""
        required = (
            math.log(self.miss_chance, 1 - self.similarity)
            if self.similarity < 1
            else 1
        )
        return max(self.agreeing, math.ceil(required))

    @property
    def span(self) -> int:
        """Number of shingles per passage."""
        return self.passage_words - self.shingle_words + 1


class Windows(NamedTuple):
    """Cartesian tree nodes: text row, min-hash key, and shingle positions ``left <= centre <= right`` in that text."""

    rows: np.ndarray
    keys: np.ndarray
    left: np.ndarray
    centre: np.ndarray
    right: np.ndarray


def compact_windows(
    shingles: np.ndarray, offsets: np.ndarray, span: int, hashes: int
) -> Windows:
    """Return the Cartesian tree nodes that span at least ``span`` shingles, for each text and hash function.

    The hash functions are evenly spaced rotations of one hash, so they select different shingles of a passage.
    """
    # Sentinels of rank 0 delimit each text. Ranks carry their position in the low 32 bits, so ties break to the left.
    sentinels = offsets + np.arange(len(offsets))
    padded = np.insert(shingles, offsets, 0)
    positions = np.arange(len(padded), dtype=np.uint64)
    trees = []
    for hash_id in range(hashes):
        ranks = ((padded + np.uint64((hash_id << 64) // hashes)) >> 33) + 1
        ranks[sentinels] = 0
        minima = arrays.sliding_minimum(ranks << 32 | positions, span)
        nodes = arrays.distinct(
            np.append(
                (minima[arrays.run_offsets(minima)[:-1]] & _LOW_HALF).view(np.int64),
                sentinels,
            )
        )
        trees.append(
            (
                nodes,
                ranks[nodes] << 32 | positions[nodes],
                np.full(len(nodes), hash_id, np.uint64),
            )
        )

    # A node's span is bounded by its nearest ancestors, which are at least as wide and so were also selected.
    nodes, ranks, hash_ids = map(np.concatenate, zip(*trees))
    inner = np.flatnonzero(ranks > _LOW_HALF)
    before, after = (
        nodes[ancestors[inner]] for ancestors in arrays.nearest_smaller(ranks)
    )
    rows = np.searchsorted(sentinels, nodes[inner]) - 1
    bases = sentinels[rows] + 1
    keys = (padded[nodes[inner]] + hash_ids[inner]).view(np.int64)
    return Windows(
        rows, keys, before + 1 - bases, nodes[inner] - bases, after - 1 - bases
    )


def aligned_similarities(
    shingles: np.ndarray, source_shingles: np.ndarray, starts: np.ndarray, span: int
) -> np.ndarray:
    """Compute the Jaccard similarity of the ``span`` shingles at each start position in two equal-length arrays."""
    mismatch_counts = arrays.sizes_to_offsets(shingles != source_shingles)
    result = np.ones(len(starts))
    mismatched = np.flatnonzero(
        mismatch_counts[starts + span] > mismatch_counts[starts]
    )
    for begin in range(0, len(mismatched), PAIRS_IN_MEMORY):
        chunk = mismatched[begin : begin + PAIRS_IN_MEMORY]
        left, right = (
            sliding_window_view(side, span)[starts[chunk]]
            for side in (shingles, source_shingles)
        )
        union = _count_distinct_per_row(np.hstack([left, right]))
        result[chunk] = (
            _count_distinct_per_row(left) + _count_distinct_per_row(right) - union
        ) / union
    return result


def _count_distinct_per_row(matrix: np.ndarray) -> np.ndarray:
    matrix.sort()
    return 1 + np.count_nonzero(matrix[:, 1:] != matrix[:, :-1], axis=1)


class WindowIndex:
    """Inverted shingle index over windows sorted by tile, then id. Only windows in the same tile are compared."""

    def __init__(self, batch: pa.RecordBatch, settings: PassageConfig):
        shingles, self.bounds = texts.hash_shingles(
            texts.split_on_whitespace(batch["text"]), settings.shingle_words
        )
        self._span = settings.span
        self._similarity = settings.similarity
        self.rows, self._counts = (
            arrays.parent_indices(self.bounds),
            np.diff(self.bounds) - settings.span + 1,
        )
        self.starts = arrays.ranges(self.bounds[:-1], self._counts)

        tiles = batch["tile"].to_numpy()
        shingles ^= tiles.view(np.uint64)[self.rows]
        order = arrays.stable_argsort(shingles)
        self._lists, self._holders = (
            arrays.run_offsets(shingles[order]),
            self.rows[order],
        )
        # Per shingle: its posting list, the distance to its previous occurrence, and its count under lower ids.
        self._list, self._gaps, self._earlier = np.empty((3, len(order)), np.int32)
        self._list[order] = list_ids = arrays.parent_indices(self._lists)
        self._gaps[order] = np.diff(order, prepend=0)
        self._gaps[order[self._lists[:-1]]] = self._span
        doc_indices = arrays.parent_indices(
            arrays.run_offsets(batch["doc_id"].to_numpy())
        )
        runs = arrays.run_offsets(list_ids << 32 | doc_indices[self._holders])
        self._earlier[order] = (
            np.repeat(runs[:-1], np.diff(runs)) - self._lists[list_ids]
        )

        self._sizes = self._distinct(np.ones(len(order), dtype=bool), self._gaps)
        self._least_size = np.minimum.reduceat(
            self._sizes[self.starts], arrays.sizes_to_offsets(self._counts)[:-1]
        )
        runs = arrays.run_offsets(tiles)
        self._least_in_tile = np.repeat(
            np.minimum.reduceat(self._least_size, runs[:-1]), np.diff(runs)
        )

    def _distinct(self, mask: np.ndarray, gaps: np.ndarray) -> np.ndarray:
        """Count the distinct shingles selected by ``mask`` in the passage starting at each position."""
        positions = np.flatnonzero(mask)
        counted_from = np.maximum(
            positions + 1 - np.minimum(gaps[positions], self._span), 0
        )
        return np.cumsum(np.bincount(counted_from, minlength=len(mask)) - mask) + mask

    def _may_reach(
        self, overlap: np.ndarray, size: np.ndarray, min_size: np.ndarray
    ) -> np.ndarray:
        return overlap / (size + np.maximum(min_size - overlap, 0)) >= self._similarity

    def matches(
        self, starts: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield batches of (starts, source starts, similarities) for passages that match a source with a lower id."""
        seen_counts = self._distinct(self._earlier > 0, self._gaps)[starts]
        starts = starts[
            self._may_reach(
                seen_counts, self._sizes[starts], self._least_in_tile[self.rows[starts]]
            )
        ]
        for begin in range(0, len(starts), PASSAGES_AT_ONCE):
            chunk = starts[begin : begin + PASSAGES_AT_ONCE]
            contains = self._membership(chunk)
            for queries, candidates in self._shortlists(chunk):
                # Check the first few candidate windows per passage, and widen the search only while it is unmatched.
                ranks = np.arange(len(queries)) - np.searchsorted(queries, queries)
                step = 4
                while len(queries):
                    checked = ranks < step
                    positions, similarities = self._closest(
                        chunk, contains, queries[checked], candidates[checked]
                    )
                    best = _argmax_per_group(
                        similarities, arrays.run_offsets(queries[checked])
                    )
                    best = best[similarities[best] >= self._similarity]
                    matched = np.zeros(len(chunk), dtype=bool)
                    matched[queries[checked][best]] = True
                    yield chunk[matched], positions[best], similarities[best]
                    pending = ~(checked | matched[queries])
                    queries = queries[pending]
                    candidates = candidates[pending]
                    ranks = ranks[pending] - step
                    step = 8 * step

    def _membership(self, starts: np.ndarray) -> PairPredicate:
        """Build a predicate for whether passages (indices into ``starts``) contain the shingles at given positions."""
        passage_lists = self._list[starts[:, None] + np.arange(self._span)]
        list_ids = arrays.distinct(passage_lists.ravel())
        codes = np.zeros(len(self._lists), np.int32)
        codes[list_ids] = np.arange(1, len(list_ids) + 1)
        table = np.zeros((len(starts), len(list_ids) + 1), dtype=bool)
        np.put_along_axis(table, codes.take(passage_lists), True, axis=1)
        return lambda queries, positions: table.take(
            queries * table.shape[1] + codes.take(self._list[positions])
        )

    def _shortlists(
        self, starts: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield (passage index, earlier window) candidate pairs in ascending order, using prefix filtering.

        A candidate must contain enough of the passage's rarest shingles. No true source can lack all of them.
        """
        offsets = np.arange(self._span)
        sizes = self._sizes[starts]
        positions = starts[:, None] + offsets
        frequencies = np.where(
            self._gaps[positions] > offsets,
            self._earlier[positions],
            np.int64(len(self.rows)),
        )
        prefix_sizes = np.minimum(
            (sizes * (1 - self._similarity)).astype(np.int64) + 2, sizes
        )
        rarest = (
            np.sort(frequencies << 32 | positions)[offsets < prefix_sizes[:, None]]
            & _LOW_HALF
        )
        prefix_offsets = arrays.sizes_to_offsets(prefix_sizes)
        query_bits = arrays.parent_indices(prefix_offsets) << 32
        for begin, end in arrays.chunk_ranges(
            arrays.sizes_to_offsets(self._earlier[rarest])[prefix_offsets],
            SHINGLES_AT_ONCE,
        ):
            chunk = slice(prefix_offsets[begin], prefix_offsets[end])
            lengths = self._earlier[rarest[chunk]]
            window_rows = self._holders[
                arrays.ranges(self._lists[self._list[rarest[chunk]]], lengths)
            ]
            pairs = np.sort(np.repeat(query_bits[chunk], lengths) | window_rows)
            runs = arrays.run_offsets(pairs)
            queries = pairs[runs[:-1]] >> 32
            candidates = pairs[runs[:-1]] & _LOW_HALF
            max_overlap = sizes[queries] - np.maximum(
                prefix_sizes[queries] - np.diff(runs), 0
            )
            is_viable = self._may_reach(
                max_overlap, sizes[queries], self._least_size[candidates]
            )
            yield queries[is_viable], candidates[is_viable]

    def _closest(
        self,
        starts: np.ndarray,
        contains: PairPredicate,
        queries: np.ndarray,
        candidates: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """For each (passage index, window) pair, return the start and similarity of the best match in the window."""
        best_starts = np.empty(len(candidates), np.int64)
        best_similarities = np.empty(len(candidates))
        lengths = self._counts[candidates] + self._span - 1
        for begin, end in arrays.chunk_ranges(
            arrays.sizes_to_offsets(lengths), SHINGLES_AT_ONCE
        ):
            chunk = slice(begin, end)
            bases = self.bounds[candidates[chunk]]
            counts = self._counts[candidates[chunk]]
            positions = arrays.ranges(bases, lengths[chunk])
            in_query = contains(np.repeat(queries[chunk], lengths[chunk]), positions)
            local_starts = arrays.ranges(
                arrays.sizes_to_offsets(lengths[chunk])[:-1], counts
            )
            overlap = self._distinct(in_query, self._gaps[positions])[local_starts]
            positions = positions[local_starts]
            sizes = np.repeat(self._sizes[starts[queries[chunk]]], counts)
            similarities = overlap / (sizes + self._sizes[positions] - overlap)
            best = _argmax_per_group(similarities, arrays.sizes_to_offsets(counts))
            best_starts[chunk], best_similarities[chunk] = (
                positions[best],
                similarities[best],
            )
        return best_starts, best_similarities


def _argmax_per_group(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the index of the first maximum in each group. Groups must be non-empty."""
    positions = np.flatnonzero(
        values == np.repeat(np.maximum.reduceat(values, offsets[:-1]), np.diff(offsets))
    )
    return positions[np.searchsorted(positions, offsets[:-1])]


def find_passages(
    documents: DataFrame, settings: PassageConfig = PassageConfig()
) -> DataFrame:
    """Find word spans in which every passage is a near duplicate of one in a document with a lower id.

    Words are split on ASCII whitespace, lowercased (A to Z only) and indexed from 0. Returns ``doc_id``, ``doc_key``,
    ``start_word``, the exclusive ``end_word``, ``source_doc_id``, ``source_start_word``, and the minimum ``similarity``
    over the span's passages. Texts shorter than a passage and rows with a null id produce no matches. Rows that share
    an id are treated as one document, represented by their lexicographically greatest text.
    """
    corpus = postings.ensure_deterministic_order(
        texts.select_id_and_text(documents).where("doc_id IS NOT NULL")
    )
    # Several intermediate tables are about as large as the corpus, so drop each as soon as its consumers finish.
    with limit_batch_size(corpus.sparkSession), temporary_tables(
        corpus.sparkSession, "rivals"
    ) as save_candidates:
        with temporary_tables(corpus.sparkSession, "windows") as save:
            shared_windows = save(postings.recurring(_windows(corpus, settings)))
            joined = save(_join_intervals(shared_windows, settings))
            resolved = _resolve_candidates(
                corpus, joined.where("first IS NOT NULL").drop("windows"), settings
            )
            unresolved = save(
                _find_unresolved_windows(joined.where("first IS NULL"), resolved)
            )
            candidates = save_candidates(
                _group_ranges_by_document(
                    _with_candidate_sources(corpus, shared_windows, unresolved, save)
                )
            )
        near_matches = _find_near_matches(
            _extract_window_texts(
                save_candidates(_with_ranges(corpus, candidates)), settings
            ),
            settings,
        )
    return _merge_adjacent_ranges(resolved.unionByName(near_matches), settings)


def remove_passages(documents: DataFrame, passages: DataFrame) -> DataFrame:
    """Remove the detected ``passages`` and their trailing whitespace from the texts, keeping all rows and columns.

    Words adjacent to an exact duplicate are kept if their match merely extends past the ends of its source.
    """

    def remove_spans(batch: pa.RecordBatch) -> Iterator[dict]:
        (data, text_offsets), words, cleaned = (
            texts.as_bytes(batch["text"]),
            texts.split_on_whitespace(batch["text"]),
            [],
        )
        for row, spans in enumerate(batch["spans"].to_pylist()):
            first, last = arrays.find_covered_ranges(*_trim_overhangs(spans))
            word_offsets = np.append(
                words.starts[words.bounds[row] : words.bounds[row + 1]],
                text_offsets[row + 1],
            )
            retained_ranges = zip(
                [text_offsets[row], *word_offsets[last + 1]],
                [*word_offsets[first], text_offsets[row + 1]],
            )
            cleaned.append(
                b"".join(
                    data[start:end].tobytes() for start, end in retained_ranges
                ).decode()
            )
        yield {"doc_id": batch["doc_id"], "doc_key": batch["doc_key"], "text": cleaned}

    span = "struct(start_word, end_word, source_doc_id, source_start_word, similarity)"
    spans = passages.groupBy("doc_id", "doc_key").agg(
        *named(spans=f"collect_set({span})")
    )
    affected = texts.join_by_document(
        texts.with_doc_key(documents).dropDuplicates(["doc_id", "doc_key"]), spans
    )
    return texts.replace_texts(
        documents,
        texts.map_slices(
            affected, remove_spans, "doc_id bigint, doc_key bigint, text string"
        ),
    )


def _trim_overhangs(spans: list[dict]) -> tuple[np.ndarray, np.ndarray]:
    """Return each span's first and last word, dropping near matches due solely to overlap with an exact duplicate."""
    start, end, source_id, source_start, similarity = map(
        np.array, zip(*(span.values() for span in spans))
    )
    sizes = end - start
    is_duplicate = np.ones(len(spans), dtype=bool)
    for i in np.flatnonzero(similarity < 1):
        covers_source = (
            (source_id == source_id[i])
            & (source_start <= source_start[i])
            & (source_start + sizes >= (source_start + sizes)[i])
        )
        overlaps = np.minimum(end, end[i]) - np.maximum(start, start[i])
        overlap = overlaps[covers_source & (similarity == 1)].max(initial=0)
        is_duplicate[i] = similarity[i] > overlap / (2 * sizes[i] - overlap)
    return start[is_duplicate], end[is_duplicate] - 1


def _windows(corpus: DataFrame, settings: PassageConfig) -> DataFrame:
    """Build a bundled posting for each compact window: key, id, centre, interval and variant.

    The interval packs the window's first and last passage start into the high and low 32 bits.
    The variant is a content hash, so windows with the same words have the same variant.
    """

    def build_postings(batch: pa.RecordBatch) -> np.ndarray:
        shingles, offsets = texts.hash_shingles(
            texts.split_on_whitespace(batch["text"]), settings.shingle_words
        )
        rows, keys, left, centre, right = compact_windows(
            shingles, offsets, settings.span, settings.hashes
        )
        first = np.maximum(left, centre - settings.span + 1)
        last = np.minimum(centre, right - settings.span + 1)
        # The first and last passages both contain the centre, so together they cover the window.
        passage_hashes = arrays.sliding_hash(shingles, settings.span)
        variants = (
            arrays.mix64(
                passage_hashes[offsets[rows] + first] + (last - first).view(np.uint64)
            )
            ^ passage_hashes[offsets[rows] + last]
        )
        doc_id = batch["doc_id"].to_numpy()[rows]
        return np.column_stack(
            [keys, doc_id, centre, first << 32 | last, variants.view(np.int64)]
        )

    return postings.bundle_postings(
        corpus, lambda batches: map(build_postings, _slice_batches(batches, "text"))
    )


def _slice_batches(
    batches: Iterator[pa.RecordBatch], column: str
) -> Iterator[pa.RecordBatch]:
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in texts.iter_slices(batch[column])
    )


def _join_intervals(shared_windows: DataFrame, settings: PassageConfig) -> DataFrame:
    """Find passage ranges for which enough min-hashes agree on a ``source_id`` and a ``shift`` within that source.

    Ranges with a null source have so many previously seen min-hashes that a later copy could not reach the agreement
    threshold against them. One extra row per document has a null range and lists the ``windows`` whose min-hash also
    occurs under a lower id. Each window is two 64-bit integers: its key, and its first and last passage packed into
    the high and low 32 bits.
    """

    def build_rows(doc_id: np.ndarray, **columns: object) -> dict:
        null_columns = dict.fromkeys(
            ["first", "last", "source_id", "shift", "windows"], pa.nulls(len(doc_id))
        )
        return {"doc_id": doc_id, **null_columns, **columns}

    def align_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for chunks in _slice_batches(batches, "piece"):
            keys, fields, source_fields = postings.pair_with_earliest(chunks, _NUMBERS)
            (doc_id, centre, intervals, _), (
                source_id,
                source_centre,
                source_intervals,
                _,
            ) = (fields.T, source_fields.T)
            yield np.column_stack(
                [
                    doc_id,
                    source_id,
                    source_centre - centre,
                    intervals,
                    source_intervals,
                    keys,
                ]
            )

    def sweep_intervals(matches: np.ndarray, _: np.ndarray) -> Iterator[dict]:
        order = np.lexsort(matches.T[2::-1])
        doc_id, source_id, shift, intervals, source_intervals, key = (
            column[order] for column in matches.T
        )
        first = intervals >> 32
        last = intervals & _LOW_HALF
        new_document = np.append(True, doc_id[1:] != doc_id[:-1])
        seen_ranges = _find_overlaps(
            new_document, first, last, settings.hashes - settings.agreeing + 1
        )
        yield build_rows(
            doc_id[seen_ranges[0]], first=seen_ranges[1], last=seen_ranges[2]
        )

        if (is_cross_doc := source_id != doc_id).any():
            windows = np.column_stack(
                [key[is_cross_doc], intervals[is_cross_doc]]
            ).ravel()
            offsets = arrays.run_offsets(doc_id[is_cross_doc])
            yield build_rows(
                doc_id[is_cross_doc][offsets[:-1]],
                windows=texts.as_binary(windows, 2 * offsets),
            )

        overlap_first = np.maximum(first, (source_intervals >> 32) - shift)
        overlap_last = np.minimum(last, (source_intervals & _LOW_HALF) - shift)
        new_alignment = new_document | np.append(
            True, (source_id[1:] != source_id[:-1]) | (shift[1:] != shift[:-1])
        )
        rows, first, last = _find_overlaps(
            new_alignment,
            overlap_first,
            np.where(is_cross_doc, overlap_last, -1),
            settings.agreeing,
        )
        yield build_rows(
            doc_id[rows],
            first=first,
            last=last,
            source_id=source_id[rows],
            shift=shift[rows],
        )

    schema = "doc_id bigint, first int, last int, source_id bigint, shift int, windows binary"
    return bundles.shuffle_and_apply(
        bundles.bundle_records(
            postings.prepend_earliest_posting(shared_windows, _NUMBERS), align_windows
        ),
        sweep_intervals,
        schema,
    )


def _find_overlaps(
    is_group_start: np.ndarray, first: np.ndarray, last: np.ndarray, min_count: int
) -> tuple[np.ndarray, ...]:
    """Return the group's first row and both endpoints of each range covered by ``min_count`` intervals of a group."""
    bases = np.flatnonzero(is_group_start)[np.cumsum(is_group_start) - 1] << 32
    first, last = arrays.find_covered_ranges(
        (bases + first)[first <= last], (bases + last)[first <= last], min_count
    )
    return first >> 32, first & _LOW_HALF, last & _LOW_HALF


def _resolve_candidates(
    corpus: DataFrame, candidates: DataFrame, settings: PassageConfig
) -> DataFrame:
    """Return passage ranges that meet the similarity threshold with their candidate source or are exact duplicates."""
    pairs = candidates.where("source_id IS NOT NULL")
    pairs = pairs.selectExpr(
        "*", "first + shift AS source_first", "last + shift AS source_last"
    )
    source_range = ["source_id", "source_first", "source_last"]
    ranges = candidates.selectExpr(
        *_RANGE, "IF(source_id IS NULL, 'hidden', 'copy') AS role"
    )
    with temporary_tables(corpus.sparkSession, "excerpts") as save:
        ranges_by_doc = save(
            _group_ranges_by_document(
                ranges.union(pairs.selectExpr(*source_range, "'source'"))
            )
        )
        excerpts = save(_build_excerpts(_with_ranges(corpus, ranges_by_doc), settings))
        copies, sources, hidden = (
            excerpts.where(f"role = '{role}'").drop("role") for role in _ROLES
        )

        sources = sources.select(*_RANGE, "text").toDF(*source_range, "source_text")
        verified = save(
            _verify_pairs(
                pairs.join(copies, _RANGE).join(sources, source_range), settings
            )
        )
        exact_matches = _find_exact_matches(
            build_passage_postings(
                hidden, verified.where("verbatim"), settings, bundled=True
            ),
            save,
        )
        return save_scratch_table(
            verified.drop("verbatim").unionByName(exact_matches), "settled"
        )


def _group_ranges_by_document(ranges: DataFrame) -> DataFrame:
    """Collect the distinct ``ranges`` of each id into an array."""
    return ranges.groupBy("doc_id").agg(
        collect_set(struct(*ranges.drop("doc_id").columns)).alias("ranges")
    )


def _with_ranges(corpus: DataFrame, wanted: DataFrame) -> DataFrame:
    """Join each id's representative text to its ``ranges`` from a materialized :func:`_group_ranges_by_document`."""
    grouped = corpus.join(wanted, "doc_id").groupBy("doc_id")
    return grouped.agg(*named(text="max(text)", ranges="first(ranges)")).select(
        "*", texts.doc_key()
    )


def _extract_ranges(
    batch: pa.RecordBatch, settings: PassageConfig
) -> tuple[np.ndarray, pa.StructArray, list[bytes]]:
    """Return the row index, range and text for each of the ``ranges`` that lies within its document."""
    data = texts.as_bytes(batch["text"])[0]
    words = texts.split_on_whitespace(batch["text"])
    rows = batch["ranges"].value_parent_indices().to_numpy()
    ranges = batch["ranges"].flatten()
    first, last = (ranges.field(name).to_numpy() for name in ("first", "last"))
    in_bounds = last + settings.passage_words <= np.diff(words.bounds)[rows]
    rows = rows[in_bounds]
    first = first[in_bounds]
    last = last[in_bounds]
    starts = words.starts[words.bounds[rows] + first]
    ends = words.ends[words.bounds[rows] + last + settings.passage_words - 1]
    return (
        rows,
        ranges.filter(in_bounds),
        [data[start:end].tobytes() for start, end in zip(starts, ends)],
    )


def _build_excerpts(holders: DataFrame, settings: PassageConfig) -> DataFrame:
    """Extract the text of each distinct passage range, once per requested ``role``."""

    def extract_excerpts(batch: pa.RecordBatch) -> Iterator[dict]:
        rows, ranges, excerpts = _extract_ranges(batch, settings)
        keys = {name: batch[name].take(rows) for name in ("doc_id", "doc_key")}
        yield {
            **keys,
            **{name: ranges.field(name) for name in ("role", "first", "last")},
            "text": excerpts,
        }

    schema = (
        "doc_id bigint, doc_key bigint, role string, first int, last int, text string"
    )
    return texts.map_slices(holders, extract_excerpts, schema)


def _verify_pairs(pairs: DataFrame, settings: PassageConfig) -> DataFrame:
    """Return passage ranges that meet the similarity threshold, with ``verbatim`` matches as separate ranges."""

    def verify(batch: pa.RecordBatch) -> Iterator[dict]:
        (shingles, offsets), (source_shingles, _) = (
            texts.hash_shingles(
                texts.split_on_whitespace(batch[name]), settings.shingle_words
            )
            for name in ("text", "source_text")
        )
        counts = np.diff(offsets) - settings.span + 1
        rows = arrays.parent_indices(arrays.sizes_to_offsets(counts))
        starts = arrays.ranges(offsets[:-1], counts)
        similarities = aligned_similarities(
            shingles, source_shingles, starts, settings.span
        )
        verbatim = arrays.sliding_minimum(shingles == source_shingles, settings.span)[
            starts
        ]
        runs = arrays.run_offsets(
            3 * rows + (similarities >= settings.similarity) + verbatim
        )
        min_similarities = np.minimum.reduceat(similarities, runs[:-1])
        is_similar = min_similarities >= settings.similarity
        run_first = runs[:-1][is_similar]
        run_last = runs[1:][is_similar] - 1
        bases = (batch["first"].to_numpy() - offsets[:-1])[rows[run_first]]
        yield {
            **{
                name: batch[name].take(rows[run_first])
                for name in ("doc_id", "doc_key", "source_id", "shift")
            },
            "first": bases + starts[run_first],
            "last": bases + starts[run_last],
            "similarity": min_similarities[is_similar],
            "verbatim": verbatim[run_first],
        }

    schema = "doc_id bigint, doc_key bigint, source_id bigint, shift int, first int, last int"
    return texts.map_slices(
        pairs, verify, f"{schema}, similarity double, verbatim boolean"
    )


def build_passage_postings(
    excerpts: DataFrame,
    resolved: DataFrame,
    settings: PassageConfig,
    bundled: bool = False,
) -> DataFrame:
    """Build a posting for each excerpt passage outside the ``resolved`` ranges, keyed by the hash of all its words.

    Returns one posting per row, or packed bundles if ``bundled`` is set.
    """

    def build_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in texts.rebatch_by_key(_slice_batches(batches, "text"), "doc_id"):
            doc_id, first, last = (batch[name].to_numpy() for name in _RANGE)
            words = texts.split_on_whitespace(batch["text"])
            keys, offsets = texts.hash_shingles(words, settings.passage_words)
            checksums, _ = texts.hash_shingles(
                words._replace(hashes=arrays.mix64(words.hashes)),
                settings.passage_words,
            )
            bases = arrays.parent_indices(arrays.run_offsets(doc_id)) << 32
            is_resolved = np.diff(offsets) == 0
            positions = arrays.ranges(bases + first, np.diff(offsets))
            num_started = np.searchsorted(
                np.sort((bases + first)[is_resolved]), positions, "right"
            )
            unresolved = np.flatnonzero(
                num_started
                == np.searchsorted(np.sort((bases + last)[is_resolved]), positions)
            )
            rows = arrays.parent_indices(offsets)[unresolved]
            keys = keys[unresolved].view(np.int64)
            yield {
                "key": keys,
                "doc_id": doc_id[rows],
                "first": positions[unresolved] & _LOW_HALF,
                "doc_key": batch["doc_key"].take(rows),
                "proof": checksums[unresolved].view(np.int64),
            }

    combined = excerpts.unionByName(
        resolved.select(*_RANGE, "doc_key", lit("").alias("text"))
    )
    ordered = combined.repartition("doc_id").sortWithinPartitions(*_RANGE, "text")
    if bundled:
        return postings.bundle_postings(
            ordered,
            lambda batches: (
                np.column_stack([*columns.values()])
                for columns in build_postings(batches)
            ),
        )
    return texts.map_batches(
        ordered,
        build_postings,
        "key bigint, doc_id bigint, first int, doc_key bigint, proof bigint",
    )


def _find_exact_matches(passage_postings: DataFrame, save: SaveFn) -> DataFrame:
    """Find exact duplicates in the bundled output of :func:`build_passage_postings`."""

    def match(batch: pa.RecordBatch) -> Iterator[dict]:
        _, fields, source_fields = postings.pair_with_earliest(batch, _NUMBERS)
        (doc_id, first, doc_key, checksum), (
            source_id,
            source_first,
            _,
            source_checksum,
        ) = (fields.T, source_fields.T)
        duplicates = np.flatnonzero(
            (source_id != doc_id) & (source_checksum == checksum)
        )
        columns = {
            "doc_id": doc_id,
            "doc_key": doc_key,
            "source_id": source_id,
            "shift": source_first - first,
        }
        yield {
            name: column[duplicates]
            for name, column in {**columns, "first": first}.items()
        }

    shared_passages = save(postings.recurring(passage_postings))
    schema = "doc_id bigint, doc_key bigint, source_id bigint, shift int, first int"
    matches = texts.map_slices(
        postings.prepend_earliest_posting(shared_passages, _NUMBERS),
        match,
        schema,
        column="piece",
    )
    return matches.selectExpr("*", "first AS last", "1D AS similarity")


def _find_unresolved_windows(
    packed_windows: DataFrame, resolved: DataFrame
) -> DataFrame:
    """Return the ``windows`` not fully resolved. ``open`` has one byte per passage: 1 if it has no source yet."""

    def subtract_resolved(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in texts.rebatch_by_key(batches, "doc_id"):
            doc_id, first, last = (batch[name].to_numpy() for name in _RANGE)
            data, offsets = texts.as_bytes(batch["windows"])
            bases = arrays.parent_indices(arrays.run_offsets(doc_id)) << 32
            is_resolved = np.diff(offsets) == 0
            covered_first, covered_last = arrays.find_covered_ranges(
                (bases + first)[is_resolved], (bases + last)[is_resolved]
            )
            covered_until = np.append(-1, covered_last)

            rows, (keys, intervals) = (
                arrays.parent_indices(offsets // 16),
                data.view(np.int64).reshape(-1, 2).T,
            )
            first = bases[rows] + (intervals >> 32)
            last = bases[rows] + (intervals & _LOW_HALF)
            unresolved = np.flatnonzero(
                covered_until[np.searchsorted(covered_first, first, "right")] < last
            )
            counts = (last - first + 1)[unresolved]
            positions = arrays.ranges(first[unresolved], counts)
            is_unmatched = (
                covered_until[np.searchsorted(covered_first, positions, "right")]
                < positions
            )
            yield {
                "key": keys[unresolved],
                "doc_id": doc_id[rows[unresolved]],
                "first": first[unresolved] & _LOW_HALF,
                "last": last[unresolved] & _LOW_HALF,
                "open": texts.as_binary(
                    is_unmatched.view(np.uint8), arrays.sizes_to_offsets(counts)
                ),
            }

    combined = resolved.selectExpr(*_RANGE, "X'' AS windows").union(
        packed_windows.selectExpr("doc_id", "0", "0", "windows")
    )
    ordered = combined.repartition("doc_id").sortWithinPartitions("doc_id")
    schema = "key bigint, doc_id bigint, first int, last int, open binary"
    return texts.map_partitions(ordered, subtract_resolved, schema, column="windows")


def _with_candidate_sources(
    corpus: DataFrame, shared_windows: DataFrame, unresolved: DataFrame, save: SaveFn
) -> DataFrame:
    """Union unresolved windows with the earliest window per variant of their keys, adding each key's block count."""
    # A window with a duplicated id may not come from that id's representative text, so it cannot represent other ids.
    duplicate_ids = (
        corpus.groupBy("doc_id")
        .count()
        .where("count > 1")
        .selectExpr("doc_id", "doc_id AS repeated_id")
    )
    duplicate_ids = save(duplicate_ids)
    chunks = shared_windows.join(save(unresolved.select("key").distinct()), "key")
    candidates = _explode_windows(
        chunks.select("key", "piece"), copies=not duplicate_ids.isEmpty()
    )
    variants = candidates.join(duplicate_ids, "doc_id", "left").groupBy(
        "key", "variant", "repeated_id"
    )
    sources = variants.agg(F.min(struct(*_RANGE)).alias("earliest")).select(
        "key", "earliest.*"
    )
    windows = unresolved.unionByName(sources, allowMissingColumns=True).groupBy(
        "key", *_RANGE
    )
    windows = save(windows.agg(*named(open="max(open)")))
    block_counts = windows.groupBy("key").agg(
        *named(blocks=f"int(ceil(count(*) / {BLOCK_WINDOWS}))")
    )
    return windows.join(save(block_counts), "key")


def _explode_windows(chunks: DataFrame, copies: bool) -> DataFrame:
    """Explode packed posting lists into window rows. Without ``copies``, each slice keeps its earliest per variant."""

    def unpack(batch: pa.RecordBatch) -> Iterator[dict]:
        keys, windows, _ = postings.unpack_postings(batch, _NUMBERS)
        (doc_id, _, intervals, variants), rows = windows.T, np.arange(len(keys))
        if not copies:
            rows = np.lexsort([intervals, doc_id, variants, keys])
            rows = rows[
                np.append(
                    True, (np.diff(keys[rows]) != 0) | (np.diff(variants[rows]) != 0)
                )
            ]
        columns = {
            "key": keys,
            "variant": variants,
            "doc_id": doc_id,
            "first": intervals >> 32,
            "last": intervals & _LOW_HALF,
        }
        yield {name: column[rows] for name, column in columns.items()}

    schema = "key bigint, variant bigint, doc_id bigint, first int, last int"
    return texts.map_slices(chunks, unpack, schema, column="piece")


def _extract_window_texts(holders: DataFrame, settings: PassageConfig) -> DataFrame:
    """Extract the ``text`` of each window listed in the documents' ``ranges``."""

    def extract_windows(batch: pa.RecordBatch) -> Iterator[dict]:
        rows, ranges, excerpts = _extract_ranges(batch, settings)
        keys = {name: batch[name].take(rows) for name in ("doc_id", "doc_key")}
        yield {
            **keys,
            **{name: ranges.field(name) for name in ("key", "blocks", "first", "open")},
            "text": excerpts,
        }

    schema = "doc_id bigint, doc_key bigint, key bigint, blocks int, first int, open binary, text string"
    return texts.map_slices(holders, extract_windows, schema)


def _find_near_matches(windows: DataFrame, settings: PassageConfig) -> DataFrame:
    """Match each unresolved passage to a similar one, if any, at any shift in an earlier window with the same key."""

    def search_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in texts.rebatch_by_key(batches, "tile"):
            index, is_query = WindowIndex(batch, settings), batch[
                "open"
            ].is_valid().to_numpy(zero_copy_only=False)
            starts = index.starts[is_query[index.rows[index.starts]]]
            if matches := list(
                index.matches(starts[texts.as_bytes(batch["open"].drop_null())[0] > 0])
            ):
                query_starts, source_starts, similarities = map(
                    np.concatenate, zip(*matches)
                )
                bases = batch["first"].to_numpy() - index.bounds[:-1]
                yield {
                    **{
                        name: batch[name].take(index.rows[query_starts])
                        for name in ("doc_id", "doc_key")
                    },
                    "first": bases[index.rows[query_starts]] + query_starts,
                    "source_id": batch["doc_id"].take(index.rows[source_starts]),
                    "source_first": bases[index.rows[source_starts]] + source_starts,
                    "similarity": similarities,
                }

    replicated = windows.selectExpr(
        "*",
        "pmod(hash(doc_id, first), blocks) AS block",
        "explode(sequence(0, blocks - 1)) AS partner",
    )
    tile_expr = "xxhash64(key, least(block, partner), greatest(block, partner)) AS tile"
    tiles = replicated.selectExpr(
        tile_expr, "doc_id", "doc_key", "first", "open", "text"
    )
    # A tile can cost far more than its size suggests, so fix the partition count to stop AQE coalescing by size.
    num_partitions = int(windows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = tiles.repartition(num_partitions, "tile").sortWithinPartitions(
        "tile", "doc_id", "first"
    )
    schema = "doc_id bigint, doc_key bigint, first int, source_id bigint, source_first int, similarity double"
    matches = save_scratch_table(
        texts.map_partitions(ordered, search_tiles, schema), "near-passages"
    )
    agg_exprs = named(
        best="min(struct(source_id, source_first - first AS shift, similarity))"
    )
    earliest_matches = matches.groupBy("doc_id", "doc_key", "first").agg(*agg_exprs)
    return earliest_matches.selectExpr(
        "doc_id", "doc_key", "first", "first AS last", "best.*"
    )


def _merge_adjacent_ranges(matches: DataFrame, settings: PassageConfig) -> DataFrame:
    """Merge ranges that are contiguous in both the document and its source."""
    alignment_cols = ["doc_id", "doc_key", "source_id", "shift"]
    window_spec = Window.partitionBy(*alignment_cols).orderBy("first", "last")
    covered_until = F.max("last").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = matches.withColumn("opens", col("first") > covered_until + 1)
    numbered = flagged.withColumn("stretch", count_if("opens").over(window_spec))
    grouped = numbered.groupBy(*alignment_cols, "stretch")
    return grouped.agg(
        *named(first="min(first)", last="max(last)", similarity="min(similarity)")
    ).selectExpr(
        "doc_id",
        "doc_key",
        "first AS start_word",
        f"last + {settings.passage_words} AS end_word",
        "source_id AS source_doc_id",
        "first + shift AS source_start_word",
        "similarity",
    )
