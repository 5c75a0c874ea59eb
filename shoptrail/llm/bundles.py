"""Shuffle many small records by packing several into each row, since Spark's cost is per row rather than per byte.

Records are the rows of an int64 matrix whose first column is the key. They are assigned to buckets (``lane`` column),
with at least one bucket per shuffle partition. A task holds about one bucket in memory at a time.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shoptrail.llm import arrays, texts

MIN_BUCKETS = 1 << 11

# Number of records a task buffers before assigning them to buckets.
RECORDS_PER_BATCH = 1 << 18

RecordBuilder = Callable[[Iterator[pa.RecordBatch]], Iterable[np.ndarray]]
Partitioner = Callable[[np.ndarray, int], tuple[np.ndarray, np.ndarray]]


def assign_buckets(keys: np.ndarray, lanes: int) -> np.ndarray:
    """Hash each key to a bucket id in ``[0, lanes)``."""
    return (arrays.mix64(keys.view(np.uint64)) % np.uint64(lanes)).view(np.int64)


def by_key(records: np.ndarray, lanes: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash-partition records by key, returning the row index and bucket id of each."""
    return np.arange(len(records)), assign_buckets(records[:, 0], lanes)


def bundle_records(
    df: DataFrame, build_records: RecordBuilder, partitioner: Partitioner = by_key
) -> DataFrame:
    """Run ``build_records`` on each partition and pack its output into bundles by ``partitioner`` bucket."""
    num_buckets = -(
        -MIN_BUCKETS // _get_shuffle_partitions(df)
    ) * _get_shuffle_partitions(df)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for records in _rebatch(build_records(batches)):
            indices, bucket_ids = partitioner(records, num_buckets)
            keys = np.sort(bucket_ids << 32 | indices)
            width = 8 * records.shape[1]
            indices, offsets = keys & 0xFFFFFFFF, arrays.run_offsets(keys >> 32)
            for low, high in arrays.chunk_ranges(offsets * width, texts.SLICE_BYTES):
                buckets = (
                    records.take(indices[a:b], axis=0)
                    for a, b in pairwise(offsets[low : high + 1].tolist())
                )
                # Transpose the bytes (byte stream split) so that the high bytes of small integers compress well.
                packed = [
                    bucket.view(np.uint8).T.copy().tobytes() for bucket in buckets
                ]
                yield {
                    "lane": keys[offsets[low:high]] >> 32,
                    "width": np.full(high - low, width),
                    "bundle": packed,
                }

    return texts.map_batches(df, pack_partition, "lane int, width int, bundle binary")


def shuffle_and_apply(
    df: DataFrame, func: Callable[[np.ndarray, np.ndarray], Iterable[dict]], schema: str
) -> DataFrame:
    """Shuffle the bundles and call ``func(records, bucket_ids)`` on a few complete buckets at a time."""

    def unpack_and_apply(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in texts.rebatch_by_key(batches, "lane"):
            (data, offsets), width = (
                texts.as_bytes(batch["bundle"]),
                batch["width"][0].as_py(),
            )
            records = np.empty((len(data) // width, width), np.uint8)
            offsets = offsets // width
            for start, end in pairwise(offsets.tolist()):
                records[start:end] = (
                    data[start * width : end * width].reshape(width, -1).T
                )
            yield from func(
                records.view(np.int64),
                np.repeat(batch["lane"].to_numpy(), np.diff(offsets)),
            )

    shuffled = df.repartitionById(
        _get_shuffle_partitions(df), "lane"
    ).sortWithinPartitions("lane")
    return texts.map_partitions(shuffled, unpack_and_apply, schema, column="bundle")


def _get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _rebatch(matrices: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    pending, count = [], 0
    for records in filter(len, matrices):
        pending.append(records)
        if (count := count + len(records)) >= RECORDS_PER_BATCH:
            batch = np.concatenate(pending)
            pending = []
            count = 0
            yield batch
    if pending:
        yield np.concatenate(pending)
