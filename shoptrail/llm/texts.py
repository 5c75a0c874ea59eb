"""Helpers for Spark text columns and for converting Arrow text batches to arrays of bytes, words and shingles."""

from collections.abc import Callable, Iterable, Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, expr, lit, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shoptrail.llm import arrays
from shoptrail.sources.tables import require_columns

# Bytes of text a task processes at a time, sized so that its arrays stay in the CPU cache.
SLICE_BYTES = 1 << 19

_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], dtype=np.uint64
)

SliceFunc = Callable[[pa.RecordBatch], Iterable[dict]]
PartitionFunc = Callable[[Iterator[pa.RecordBatch]], Iterable[dict]]


def select_id_and_text(documents: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null texts with empty strings."""
    require_columns(documents, ["doc_id", "text"], "document")
    return documents.selectExpr(
        "bigint(doc_id) AS doc_id", "coalesce(string(text), '') AS text"
    )


def doc_key() -> Column:
    """Hash ``doc_id`` and ``text`` to distinguish rows with null or duplicate ids and avoid join skew."""
    return expr("xxhash64(bigint(doc_id), coalesce(string(text), ''))").alias("doc_key")


def with_doc_key(documents: DataFrame) -> DataFrame:
    """Apply :func:`select_id_and_text` and add the :func:`doc_key` column."""
    return select_id_and_text(documents).withColumn("doc_key", doc_key())


def join_by_document(
    left: DataFrame, right: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join on ``doc_key`` and ``doc_id``, using null-safe equality for ``doc_id``."""
    right = right.withColumnsRenamed({"doc_id": "matched_id", "doc_key": "matched_key"})
    join_condition = expr("doc_key = matched_key AND doc_id <=> matched_id")
    return left.join(right, join_condition, how).drop("matched_id", "matched_key")


def replace_texts(documents: DataFrame, changes: DataFrame) -> DataFrame:
    """Update ``text`` from ``changes`` where ``doc_id`` and ``doc_key`` match, keeping all rows and columns."""
    keyed = documents.select(struct("*").alias("document"), "doc_id", doc_key())
    joined = join_by_document(
        keyed, changes.select("doc_id", "doc_key", "text"), "left"
    )
    updated = col("document").withField("text", coalesce("text", "document.text"))
    return joined.select(updated.alias("document")).select("document.*")


def as_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy byte view and the value offsets of a string or binary array with no nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def as_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split ``values`` at ``offsets`` into an Arrow binary array."""
    byte_offsets = pa.py_buffer(offsets.astype(np.int64) * values.itemsize)
    return pa.Array.from_buffers(
        pa.large_binary(), len(offsets) - 1, [None, byte_offsets, pa.py_buffer(values)]
    )


def iter_slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield row slices of about ``slice_bytes`` bytes each. A single longer text is never split."""
    offsets = as_bytes(texts)[1]
    return (
        slice(*row_range)
        for row_range in arrays.chunk_ranges(
            offsets + np.arange(len(offsets)), slice_bytes
        )
    )


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows so that no key spans two batches. The input must be sorted by the numeric ``key`` column."""
    pending = []
    for batch in batches:
        last_group_start = arrays.run_offsets(batch[key].to_numpy())[-2]
        if last_group_start or pending and pending[-1][key][-1] != batch[key][0]:
            yield pa.concat_batches([*pending, batch[:last_group_start]])
            pending = []
        pending.append(batch[last_group_start:])
    if pending:
        yield pa.concat_batches(pending)


def map_batches(df: DataFrame, func: PartitionFunc, schema: str) -> DataFrame:
    """Apply ``func`` with ``mapInArrow``, converting the column dicts it yields to batches matching ``schema``."""
    use_large_types = (
        df.sparkSession.conf.get("spark.sql.execution.arrow.useLargeVarTypes") == "true"
    )
    pa_schema = to_arrow_schema(
        StructType.fromDDL(schema), prefers_large_types=use_large_types
    )
    return df.mapInArrow(
        lambda batches: (
            pa.RecordBatch.from_pydict(cols, pa_schema) for cols in func(batches)
        ),
        schema,
    )


def map_partitions(
    df: DataFrame,
    func: PartitionFunc,
    schema: str,
    slice_bytes: int = SLICE_BYTES,
    column: str = "text",
) -> DataFrame:
    """Like :func:`map_batches`, but split each partition into slices with about ``slice_bytes`` bytes in ``column``."""

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterable[dict]:
        return func(
            batch[row_slice]
            for batch in batches
            for row_slice in iter_slices(batch[column], slice_bytes)
        )

    return map_batches(df, process_partition, schema)


def map_slices(
    df: DataFrame,
    func: SliceFunc,
    schema: str,
    slice_bytes: int = SLICE_BYTES,
    column: str = "text",
) -> DataFrame:
    """Like :func:`map_partitions`, but call ``func`` once per slice."""
    return map_partitions(
        df,
        lambda slices: chain.from_iterable(map(func, slices)),
        schema,
        slice_bytes,
        column,
    )


def vector_column(func: Callable[[pa.Array], np.ndarray], text: Column | str) -> Column:
    """Build an ``array<double>`` column using ``func``, which maps a text batch to a matrix with one row per text."""

    @arrow_udf("array<double>")
    def compute_vectors(column: pa.Array) -> pa.Array:
        matrix = np.concatenate(
            [func(column[row_slice]) for row_slice in iter_slices(column)]
        )
        return pa.ListArray.from_arrays(
            np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
        )

    # Mark the UDF nondeterministic so the optimizer does not duplicate it in every filter and projection that uses it.
    return compute_vectors.asNondeterministic()(coalesce(text, lit("")))


def code_points(text: str) -> np.ndarray:
    """Return the Unicode code points of ``text``."""
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """Lowercase the ASCII letters in a byte array."""
    return data | (data - ord("A") < 26).view(np.uint8) * 32


def is_whitespace(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes: space, and tab through carriage return."""
    return (data == ord(" ")) | (data - ord("\t") < 5)


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the 8-byte window at each position as a little-endian uint64, zero-padded past the end of the data."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=1)


class Words(NamedTuple):
    """Byte ranges and 64-bit hashes of the words in a text batch. ``bounds`` holds the per-text word offsets."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray


def split_words(
    data: np.ndarray, offsets: np.ndarray, is_delimiter: np.ndarray
) -> Words:
    """Split each text into words, defined as maximal runs of non-delimiter bytes."""
    after_delimiter = np.concatenate([[True], is_delimiter])
    before_delimiter = np.concatenate([is_delimiter, [True]])
    after_delimiter[offsets] = before_delimiter[offsets] = True
    starts = np.flatnonzero(after_delimiter[:-1] & ~is_delimiter)
    ends = np.flatnonzero(before_delimiter[1:] & ~is_delimiter) + 1
    return Words(
        starts, ends, _hash_ranges(data, starts, ends), np.searchsorted(starts, offsets)
    )


def split_on_whitespace(texts: pa.Array) -> Words:
    """Lowercase ASCII letters and split each text into words on ASCII whitespace."""
    data, offsets = as_bytes(texts)
    return split_words(lower_ascii(data), offsets, is_whitespace(data))


def _hash_ranges(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    windows = sliding_uint64(data)
    sizes = ends - starts
    hashes = arrays.mix64(
        (windows[starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)])
        + sizes.view(np.uint64) * arrays.GOLDEN_GAMMA
    )
    pending = np.flatnonzero(sizes > 8)
    for offset in (8, 16, 24):
        remaining = sizes[pending] - offset
        hashes[pending] = arrays.mix64(
            hashes[pending]
            ^ (
                windows[starts[pending] + offset]
                & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
            )
        )
        pending = pending[remaining > 8]
    for i in pending.tolist():
        hashes[i] = xxhash.xxh3_64_intdigest(data[starts[i] : ends[i]])
    return hashes


def hash_shingles(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash every shingle of ``width`` consecutive words, returning the hashes and their per-text offsets.

    A text with fewer than ``width`` words produces a single shingle, and a text with no words produces none.
    """
    n_words = np.diff(words.bounds)
    padding = np.where(n_words > 0, np.maximum(width - n_words, 0), 0)
    padded = np.insert(words.hashes, np.repeat(words.bounds[1:], padding), 0)
    n_shingles = np.maximum(n_words + padding - width + 1, 0)
    shingle_starts = arrays.ranges(
        arrays.sizes_to_offsets(n_words + padding)[:-1], n_shingles
    )
    return arrays.sliding_hash(padded, width)[shingle_starts], arrays.sizes_to_offsets(
        n_shingles
    )
