"""Exact substring deduplication of a corpus using longest-previous-factor (LPF) arrays.

A suffix array over the whole corpus would be many times its size. Instead, suffixes are partitioned by an anchor
(minimizer): the minimum hash of any n-gram in their first ``min_bytes``. Suffixes with a common prefix of that length
share an anchor, so each anchor gets its own suffix array, and the many anchors that occur once are skipped.
Consecutive suffixes usually share an anchor and form one text segment. Identical segments are deduplicated before
their bytes are shuffled and sorted, and skewed anchors that are still too large for one task are repartitioned using
longer n-grams. The result is exact.
"""

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from shoptrail.functions import named
from shoptrail.llm import arrays, postings, texts
from shoptrail.llm.suffix_arrays import longest_previous_factors
from shoptrail.sources.scratch import save_scratch_table

MIN_BYTES = 400
ANCHOR_BYTES = 1 << 19

# A chunk is a whole text or a segment of one. The "piece" column holds its start offset in the document.
_CHUNK_KEYS = ["doc_id", "doc_key", "piece"]
_LOCATION_STRUCT = "struct(doc_id, doc_key, start, piece)"


class Segments(NamedTuple):
    """Byte ranges in a batch of texts, each covering the suffixes that share one occurrence of an anchor."""

    rows: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    anchors: np.ndarray
    periodic: np.ndarray
    """Whether the anchor recurs closely enough that two suffixes of the same segment may match."""


def split_segments(
    data: np.ndarray, offsets: np.ndarray, min_bytes: int, gram_size: int
) -> Segments:
    """Split texts into segments so that each window of ``min_bytes`` starts in exactly one segment."""
    prefix_bytes = min(gram_size, 8)
    hashes = arrays.sliding_hash(
        texts.sliding_uint64(data) << (64 - 8 * prefix_bytes), gram_size, prefix_bytes
    )
    anchors = arrays.sliding_minimum(hashes, min_bytes - gram_size + 1)
    limits = np.maximum(offsets[1:] - min_bytes + 1, offsets[:-1])
    splits = arrays.distinct(
        np.concatenate([arrays.run_offsets(anchors), offsets, limits])
    )
    rows = np.searchsorted(offsets, splits[:-1], "right") - 1
    # Periodic text has the same anchor throughout, so split long runs into several segments.
    counts = np.where(splits[:-1] < limits[rows], -(-np.diff(splits) // min_bytes), 0)
    starts = np.repeat(splits[:-1], counts) + arrays.ranges(0, counts) * min_bytes
    n_suffixes = np.minimum(np.repeat(splits[1:], counts) - starts, min_bytes)
    periodic = np.isin(
        anchors[starts], _find_recurring_anchors(hashes, anchors[starts], min_bytes)
    )
    return Segments(
        np.repeat(rows, counts),
        starts,
        n_suffixes + min_bytes - 1,
        anchors[starts].view(np.int64),
        periodic,
    )


def _find_recurring_anchors(
    hashes: np.ndarray, anchors: np.ndarray, window_size: int
) -> np.ndarray:
    """Return hashes that recur within ``window_size`` n-grams: every such anchor, and possibly other hashes."""
    anchor_filter = np.zeros(1 << 16, dtype=bool)
    anchor_filter[anchors.astype(np.uint16)] = True
    positions = np.flatnonzero(anchor_filter.take(hashes.astype(np.uint16)))
    positions = positions[np.argsort(hashes[positions], kind="stable")]
    candidates = hashes[positions]
    return arrays.distinct(
        candidates[1:][
            (candidates[1:] == candidates[:-1]) & (np.diff(positions) < window_size)
        ]
    )


def find_repeats(
    documents: DataFrame,
    min_bytes: int = MIN_BYTES,
    keep_first: bool = True,
    anchor_bytes: int = ANCHOR_BYTES,
) -> DataFrame:
    """Find duplicate substrings of at least ``min_bytes`` and return one row per document with bytes to remove.

    Texts are compared as UTF-8. A match may overlap itself but never crosses documents. With ``keep_first``, the first
    occurrence by id and offset is not a duplicate. Returns ``doc_id``, ``doc_key``, the maximal removed ``spans``,
    ``n_removed``, the ``kept`` bytes, and those bytes decoded as ``text`` with partial characters dropped.

    Each row is a document, and null ids sort first. Rows with the same id and text are duplicates that tie for first
    occurrence and share one result. Each task sorts at most roughly ``anchor_bytes`` at a time.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be at least 1")
    gram_size = -(-min_bytes // 3)
    candidates = _find_candidates(
        postings.ensure_deterministic_order(texts.with_doc_key(documents)),
        min_bytes,
        gram_size,
    )
    chunks = candidates.selectExpr(
        "doc_id", "doc_key", "0L AS piece", "binary(text) AS data", "anchors"
    )
    removals = []
    while True:
        segments = _build_segments(chunks, min_bytes, gram_size)
        deduped = segments.groupBy("anchor", "digest", "size")
        deduped = deduped.agg(
            *named(
                first=f"min({_LOCATION_STRUCT})",
                copies="count(*)",
                periodic="every(periodic)",
            )
        )
        deduped = save_scratch_table(deduped, "distinct-segments")
        duplicates = segments.join(
            deduped.where("copies > 1").select("anchor", "digest", "first"),
            ["anchor", "digest"],
        )
        duplicates = (
            duplicates.where(f"{_LOCATION_STRUCT} != first")
            if keep_first
            else duplicates
        )
        removals.append(
            duplicates.selectExpr("doc_id", "doc_key", "start", "start + size AS end")
        )

        is_skewed = f"sum(size) > {anchor_bytes} AND {gram_size < min_bytes}"
        anchor_stats = deduped.groupBy("anchor").agg(
            *named(may_match="count(*) > 1 OR any(periodic)", heavy=is_skewed)
        )
        anchor_stats = postings.materialize_for_skew_join(
            anchor_stats.where("may_match")
        )
        chunks = _fetch_segments(
            chunks,
            deduped.join(anchor_stats, "anchor").select(
                "first.*", "size", "anchor", "heavy"
            ),
        )
        removals.append(
            _find_repeated_ranges(chunks.where("NOT heavy"), min_bytes, keep_first)
        )
        if anchor_stats.where("heavy").isEmpty():
            return _remove_ranges(candidates, reduce(DataFrame.union, removals))
        chunks = chunks.where("heavy")
        gram_size = min_bytes - (min_bytes - gram_size) // 6


def remove_repeats(
    documents: DataFrame, min_bytes: int = MIN_BYTES, keep_first: bool = True
) -> DataFrame:
    """Remove the spans found by :func:`find_repeats`, preserving all rows and columns. Null texts stay null."""
    return texts.replace_texts(
        documents, find_repeats(documents, min_bytes, keep_first)
    )


def _find_candidates(documents: DataFrame, min_bytes: int, gram_size: int) -> DataFrame:
    """Return the documents whose anchors occur more than once, with those anchors listed in ``anchors``."""

    def emit_postings(batch: pa.RecordBatch) -> Iterator[dict]:
        segments = split_segments(*texts.as_bytes(batch["text"]), min_bytes, gram_size)
        rows, anchors = (
            np.repeat(values, 1 + segments.periodic)
            for values in (segments.rows, segments.anchors)
        )
        yield {
            "key": anchors,
            "doc_key": batch["doc_key"].take(rows),
            "repeat": postings.rank_local_duplicates(anchors),
        }

    index = texts.map_slices(
        documents,
        emit_postings,
        "key bigint, doc_key bigint, repeat int",
        texts.SLICE_BYTES // 4,
    )
    doc_anchors = (
        postings.recurring(index)
        .groupBy("doc_key")
        .agg(*named(anchors="collect_set(key)"))
    )
    return save_scratch_table(
        documents.join(postings.materialize_for_skew_join(doc_anchors), "doc_key"),
        "suspects",
    )


def _build_segments(chunks: DataFrame, min_bytes: int, gram_size: int) -> DataFrame:
    """Split chunks into hashed segments. If there is an ``anchors`` column, keep only segments with those anchors."""

    def segment_batch(batch: pa.RecordBatch) -> Iterator[dict]:
        data, offsets = texts.as_bytes(batch["data"])
        batch_segments = split_segments(data, offsets, min_bytes, gram_size)
        if "anchors" in batch.schema.names:
            anchor_mask = np.isin(
                batch_segments.anchors, batch["anchors"].flatten().to_numpy()
            )
            batch_segments = Segments(
                *(values[anchor_mask] for values in batch_segments)
            )
        ends = (batch_segments.starts + batch_segments.sizes).tolist()
        yield {
            **{name: batch[name].take(batch_segments.rows) for name in _CHUNK_KEYS},
            "start": (batch["piece"].to_numpy() - offsets[:-1])[batch_segments.rows]
            + batch_segments.starts,
            "size": batch_segments.sizes,
            "anchor": batch_segments.anchors,
            "periodic": batch_segments.periodic,
            "digest": [
                xxhash.xxh3_128_digest(data[start:end])
                for start, end in zip(batch_segments.starts.tolist(), ends)
            ],
        }

    schema = "doc_id bigint, doc_key bigint, piece bigint, start bigint, size int, anchor bigint, periodic boolean"
    segments = texts.map_slices(
        chunks,
        segment_batch,
        f"{schema}, digest binary",
        texts.SLICE_BYTES // 4,
        "data",
    )
    return save_scratch_table(segments, "segments")


def _fetch_segments(chunks: DataFrame, segments: DataFrame) -> DataFrame:
    """Extract the given segments as new chunks, preserving their ``anchor`` and ``heavy`` (skew) flag."""

    def extract_segments(batch: pa.RecordBatch) -> Iterator[dict]:
        (data, offsets), requested = (
            texts.as_bytes(batch["data"]),
            batch["wanted"].flatten(),
        )
        rows = batch["wanted"].value_parent_indices().to_numpy()
        sizes = requested.field("size").to_numpy()
        starts = (offsets[:-1] - batch["piece"].to_numpy())[rows] + requested.field(
            "start"
        ).to_numpy()
        yield {
            **{name: batch[name].take(rows) for name in ("doc_id", "doc_key")},
            **{name: requested.field(name) for name in ("anchor", "heavy")},
            "piece": requested.field("start"),
            "data": [
                data[start : start + size].tobytes()
                for start, size in zip(starts.tolist(), sizes.tolist())
            ],
        }

    ranges = segments.groupBy(_CHUNK_KEYS).agg(
        *named(wanted="collect_list(struct(start, size, anchor, heavy))")
    )
    source_chunks = _deduplicate_and_join(
        chunks.select(*_CHUNK_KEYS, "data"), ranges, "piece"
    )
    schema = "doc_id bigint, doc_key bigint, piece bigint, anchor bigint, heavy boolean, data binary"
    return save_scratch_table(
        texts.map_slices(source_chunks, extract_segments, schema, column="data"),
        "pieces",
    )


def _deduplicate_and_join(
    left: DataFrame, right: DataFrame, *extra_keys: str
) -> DataFrame:
    """Deduplicate ``left`` and join ``right`` by document. Both steps use the same keys to avoid a second shuffle."""
    join_keys = ["doc_key", "plain_id", *extra_keys]
    non_null_id = "coalesce(doc_id, 0) AS plain_id"
    deduped = left.selectExpr("*", non_null_id).dropDuplicates(join_keys)
    return deduped.join(
        right.selectExpr("*", non_null_id).drop("doc_id"), join_keys
    ).drop("plain_id")


def _find_repeated_ranges(
    segments: DataFrame, min_bytes: int, keep_first: bool
) -> DataFrame:
    """Return the byte ranges of suffixes whose longest previous factor is at least ``min_bytes``."""

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in texts.rebatch_by_key(batches, "anchor"):
            data, offsets = texts.as_bytes(batch["data"])
            starts = arrays.ranges(offsets[:-1], np.diff(offsets) - min_bytes + 1)
            lengths, sources = longest_previous_factors(data, starts, min_bytes)
            is_duplicate = lengths >= min_bytes
            if not keep_first:
                is_duplicate[sources[is_duplicate]] = True
            # Add the row index so that a range cannot extend into the next segment.
            positions = (
                starts[is_duplicate]
                + np.searchsorted(offsets, starts[is_duplicate], "right")
                - 1
            )
            first, last = arrays.find_consecutive_ranges(positions)
            rows = (
                np.searchsorted(offsets + np.arange(len(offsets)), first, "right") - 1
            )
            base_offsets = batch["piece"].to_numpy()[rows] - offsets[rows] - rows
            keys = {name: batch[name].take(rows) for name in ("doc_id", "doc_key")}
            yield {
                **keys,
                "start": base_offsets + first,
                "end": base_offsets + last + min_bytes,
            }

    sorted_segments = segments.repartition("anchor").sortWithinPartitions(
        "anchor", *_CHUNK_KEYS
    )
    schema = "doc_id bigint, doc_key bigint, start bigint, end bigint"
    return texts.map_partitions(
        sorted_segments, search_partition, schema, texts.SLICE_BYTES // 8, "data"
    )


def _remove_ranges(candidates: DataFrame, removals: DataFrame) -> DataFrame:
    def remove_spans(batch: pa.RecordBatch) -> Iterator[dict]:
        data, offsets = texts.as_bytes(batch["text"])
        rows, ranges = (
            batch["ranges"].value_parent_indices().to_numpy(),
            batch["ranges"].flatten(),
        )
        # Leave a one-byte gap between texts so that spans cannot merge across documents.
        padded_offsets = offsets + np.arange(len(offsets))
        starts, ends = (
            padded_offsets[rows] + ranges.field(name).to_numpy()
            for name in ("start", "end")
        )
        first, last = arrays.find_covered_ranges(starts, ends - 1)
        span_offsets = np.searchsorted(first, padded_offsets)
        rows, sizes = arrays.parent_indices(span_offsets), last - first + 1

        splits = np.concatenate(
            [[0], np.column_stack([first - rows, last + 1 - rows]).ravel(), [len(data)]]
        )
        removed = arrays.sizes_to_offsets(sizes)[span_offsets]
        retained = texts.as_binary(
            data[np.repeat(np.arange(len(splits) - 1) % 2 == 0, np.diff(splits))],
            offsets - removed,
        )
        spans = pa.StructArray.from_arrays(
            [first - padded_offsets[rows], last + 1 - padded_offsets[rows]],
            ["start", "end"],
        )
        yield {
            "doc_id": batch["doc_id"],
            "doc_key": batch["doc_key"],
            "spans": pa.ListArray.from_arrays(span_offsets, spans),
            "n_removed": np.diff(removed),
            "kept": retained,
            "text": [value.decode(errors="ignore") for value in retained.to_pylist()],
        }

    ranges = removals.groupBy("doc_id", "doc_key").agg(
        *named(ranges="collect_set(struct(start, end))")
    )
    affected_docs = _deduplicate_and_join(
        candidates.drop("anchors"), postings.materialize_for_skew_join(ranges)
    )
    schema = "doc_id bigint, doc_key bigint, spans array<struct<start: bigint, end: bigint>>, n_removed bigint"
    return texts.map_slices(
        affected_docs, remove_spans, f"{schema}, kept binary, text string"
    )
