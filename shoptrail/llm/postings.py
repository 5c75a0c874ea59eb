"""Operations on posting lists that tolerate arbitrary key skew."""

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import coalesce, col, count, when, xxhash64

from shoptrail.llm import arrays, bundles, texts
from shoptrail.sources.scratch import (
    materialize,
    releasing_shuffles,
    save_scratch_table,
)

# Maximum number of postings per chunk of a packed posting list.
PIECE_POSTINGS = 64


def materialize_for_skew_join(totals: DataFrame) -> DataFrame:
    """Materialize per-key totals so they can be joined back to rows with hot keys.

    Spark splits skewed join partitions only if it shuffles both sides for that join, and it would not reshuffle
    the direct output of an aggregation.
    """
    with releasing_shuffles(totals.sparkSession):
        return materialize(totals.select("*"))


def ensure_deterministic_order(df: DataFrame) -> DataFrame:
    """Materialize ``df`` if its plan has a shuffle, since a retried task may fetch shuffled rows in another order."""
    has_shuffle = re.search(
        r"\bExchange\b", df._jdf.queryExecution().executedPlan().toString()
    )
    return save_scratch_table(df, "ordered-input") if has_shuffle else df


def rank_local_duplicates(keys: np.ndarray) -> np.ndarray:
    """Return each key's 1-based occurrence number within a slice, or 0 if the key is unique in that slice."""
    order = np.argsort(keys, kind="stable")
    counts = np.diff(arrays.run_offsets(keys[order]))
    ranks = np.zeros(len(keys), np.int32)
    ranks[order] = arrays.ranges((counts > 1).astype(np.int64), counts)
    return ranks


def recurring(postings: DataFrame) -> DataFrame:
    """Return the postings whose ``key`` occurs more than once, using a single shuffle.

    The ``repeat`` column comes from :func:`rank_local_duplicates`. Only a key's first posting in each slice goes to
    the key's partition. The rest are known duplicates and are spread across partitions. A retried task must assign
    the same ranks or postings would be lost, so the input rows must be fully sorted or passed through
    :func:`ensure_deterministic_order`.

    The same applies to postings from :func:`bundle_postings`, which stay packed: each row holds one chunk (``piece``)
    of the posting list for a ``key``. One chunk per list is flagged as its ``head`` and starts with its earliest posting.
    """
    if "bundle" in postings.columns:
        return bundles.shuffle_and_apply(
            postings,
            _find_duplicate_key_chunks,
            "key bigint, head boolean, full boolean, piece binary",
        )
    # Partitioning by a single numeric column lets Spark use radix sort.
    partition_key = when(col("repeat") > 1, xxhash64(*postings.columns)).otherwise(
        col("key")
    )
    salted = postings.withColumns(
        {"lane": partition_key, "key": when(col("repeat") > 0, col("key"))}
    ).drop("repeat")
    flagged = salted.withColumn(
        "recurs",
        col("key").isNotNull() | (count("*").over(Window.partitionBy("lane")) > 1),
    )
    return (
        flagged.where("recurs")
        .withColumn("key", coalesce("key", "lane"))
        .drop("recurs", "lane")
    )


def bundle_postings(df: DataFrame, build_records: bundles.RecordBuilder) -> DataFrame:
    """Bundle the postings from ``build_records``. Within a key, they compare lexicographically by their other fields."""
    return bundles.bundle_records(df, build_records, _partition_chunks)


def prepend_earliest_posting(chunks: DataFrame, num_fields: int) -> DataFrame:
    """Return each ``key`` and ``piece`` with its list's earliest posting first. Postings have ``num_fields`` fields."""
    earliest = chunks.where("head AND full").selectExpr(
        "key", f"substring(piece, 1, {8 * num_fields}) AS earliest"
    )
    tail_chunks = (
        chunks.where("NOT head")
        .join(earliest, "key")
        .selectExpr("key", "concat(earliest, piece) AS piece")
    )
    return chunks.where("head").select("key", "piece").union(tail_chunks)


def unpack_postings(
    chunks: pa.RecordBatch, num_fields: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Unpack chunks into each posting's key, its ``num_fields`` other fields, and the chunk offsets."""
    data, offsets = texts.as_bytes(chunks["piece"])
    offsets = offsets // (8 * num_fields)
    return (
        np.repeat(chunks["key"].to_numpy(), np.diff(offsets)),
        data.view(np.int64).reshape(-1, num_fields),
        offsets,
    )


def pair_with_earliest(
    chunks: pa.RecordBatch, num_fields: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each later posting's key and fields, and the fields of the earliest posting for that key.

    The chunks must come from :func:`prepend_earliest_posting`.
    """
    keys, fields, offsets = unpack_postings(chunks, num_fields)
    earliest = np.repeat(fields[offsets[:-1]], np.diff(offsets), axis=0)
    later_rows = np.flatnonzero((fields != earliest).any(axis=1))
    return (
        keys[later_rows],
        fields.take(later_rows, axis=0),
        earliest.take(later_rows, axis=0),
    )


def _lists(records: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the row order that groups postings by key with each key's earliest first, and the group offsets."""
    hashes = arrays.mix64(records[:, 0].view(np.uint64))
    order = arrays.stable_argsort(hashes)
    offsets = runs = arrays.run_offsets(hashes[order])
    min_indices = np.arange(len(order))
    for column in records.T[1:]:
        if len(min_indices) == len(offsets) - 1:
            break
        values = column[order[min_indices]]
        is_min = values == np.repeat(
            np.minimum.reduceat(values, runs[:-1]), np.diff(runs)
        )
        min_indices = min_indices[is_min]
        runs = arrays.sizes_to_offsets(is_min)[runs]
    group_starts = offsets[:-1]
    min_indices = min_indices[runs[:-1]]
    order[group_starts], order[min_indices] = order[min_indices], order[group_starts]
    return order, offsets


def _partition_chunks(records: np.ndarray, lanes: int) -> tuple[np.ndarray, np.ndarray]:
    """Assign each posting list's first chunk to its key's bucket, and spread the rest across negative buckets."""
    order, offsets = _lists(records)
    ranks = np.arange(len(order)) - np.repeat(offsets[:-1], np.diff(offsets))
    buckets = bundles.assign_buckets(records[:, 0], lanes)[order]
    overflow = np.flatnonzero(ranks >= PIECE_POSTINGS)
    chunk_starts = order[overflow - ranks[overflow] % PIECE_POSTINGS]
    buckets[overflow] = ~bundles.assign_buckets(
        records[chunk_starts, 0] + records[chunk_starts, 1] + chunk_starts, lanes
    )
    return order, buckets


def _find_duplicate_key_chunks(records: np.ndarray, lane: np.ndarray) -> Iterator[dict]:
    for in_key_bucket, postings in enumerate(
        np.split(records, [np.searchsorted(lane, 0)])
    ):
        order, offsets = _lists(postings)
        sizes = np.diff(offsets)
        is_duplicate = (sizes > 1) | (not in_key_bucket)
        postings = postings.take(order[np.repeat(is_duplicate, sizes)], axis=0)
        ranks = arrays.ranges(np.zeros_like(sizes[is_duplicate]), sizes[is_duplicate])
        chunk_offsets = np.append(
            np.flatnonzero(ranks % PIECE_POSTINGS == 0), len(postings)
        )
        if len(postings):
            yield {
                "key": postings[chunk_offsets[:-1], 0],
                "head": (ranks[chunk_offsets[:-1]] == 0) & bool(in_key_bucket),
                "full": np.diff(chunk_offsets) == PIECE_POSTINGS,
                "piece": texts.as_binary(
                    postings[:, 1:].flatten(), chunk_offsets * (postings.shape[1] - 1)
                ),
            }
