"""Best-fit packing of tokenised documents into training sequences, splitting only documents that exceed the capacity.

Chunks are hash-partitioned into groups of bounded size, Spark sorts each group by descending length, and each chunk
is assigned to the open sequence with the smallest remaining capacity that fits it. A segment tree over the remaining
capacities finds that sequence in logarithmic time (Ding et al., "Fewer truncations improve language modeling", 2024).
"""

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr, lit, pmod, struct, xxhash64
from pyspark.sql.types import LongType, StructField, StructType

from shoptrail.functions import named
from shoptrail.llm import arrays, texts, tokens
from shoptrail.sources.scratch import save_scratch_table

CAPACITY = 4096

# Each group ends with a few underfilled sequences. At this group size, they are a negligible fraction.
PIECES_PER_GROUP = 50_000


class OpenSequences:
    """The sequences of one group, numbered from 0 and indexed by remaining capacity."""

    def __init__(self, capacity: int):
        self._capacity, self._opened = capacity, 0
        self._leaves = 1 << capacity.bit_length()
        # Leaf r stores r while some sequence has exactly r tokens free. Internal nodes store their subtree's maximum.
        self._most_room = [0] * (2 * self._leaves)
        self._by_room: dict[int, list[int]] = defaultdict(list)

    def place(self, length: int) -> tuple[int, int]:
        """Assign a chunk to the best-fitting sequence, or a new one if none fits. Return its index and the offset."""
        if not 0 < length <= self._capacity:
            raise ValueError(
                f"A piece of {length} tokens cannot go into sequences of {self._capacity}"
            )
        if self._most_room[1] >= length:
            remaining = self._tightest(length)
            sequence_index = self._by_room[remaining].pop()
            self._refresh(remaining)
        else:
            remaining = self._capacity
            sequence_index = self._opened
            self._opened += 1
        if remaining > length:
            self._by_room[remaining - length].append(sequence_index)
            self._refresh(remaining - length)
        return sequence_index, self._capacity - remaining

    def _tightest(self, length: int) -> int:
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._most_room[2 * node] < length)
        return node - self._leaves

    def _refresh(self, remaining: int) -> None:
        node = self._leaves + remaining
        subtree_max = remaining if self._by_room[remaining] else 0
        while node and self._most_room[node] != subtree_max:
            self._most_room[node] = subtree_max
            node, subtree_max = node // 2, max(subtree_max, self._most_room[node ^ 1])


def tokenise_and_chunk(
    documents: DataFrame, vocabulary: str, end_id: int, capacity: int = CAPACITY
) -> DataFrame:
    """Tokenise each row, append ``end_id``, and split into chunks of ``capacity`` tokens (the last may be shorter).

    Returns ``doc_id``, ``piece`` (zero-based chunk index), ``start`` (token offset in the document), ``length`` and
    ``ids`` (little-endian uint32 token ids). An empty or null text yields one chunk containing only ``end_id``. Each
    row is treated as a separate document, even if its id is null or duplicated.
    """
    encode = tokens.encoder(documents.sparkSession, vocabulary, end_id)

    def chunk_batch(batch: pa.RecordBatch) -> Iterator[dict]:
        token_ids, doc_offsets = encode(batch["text"])
        chunk_counts = -(-np.diff(doc_offsets) // capacity)
        doc_indices = arrays.parent_indices(arrays.sizes_to_offsets(chunk_counts))
        chunk_indices = arrays.ranges(0, chunk_counts)
        chunk_offsets = np.append(
            doc_offsets[doc_indices] + chunk_indices * capacity, len(token_ids)
        )
        yield {
            "doc_id": batch["doc_id"].take(doc_indices),
            "piece": chunk_indices,
            "start": chunk_indices * capacity,
            "length": np.diff(chunk_offsets),
            "ids": texts.as_binary(token_ids, chunk_offsets),
        }

    schema = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
    return texts.map_slices(
        texts.select_id_and_text(documents), chunk_batch, schema, tokens.SLICE_BYTES
    )


def compute_group_count(
    documents: DataFrame, pieces_per_group: int = PIECES_PER_GROUP
) -> int:
    """Return the number of groups for :func:`pack`. Only a document's last chunk can leave a sequence partly filled."""
    return max(1, -(-documents.count() // pieces_per_group))


def pack(pieces: DataFrame, groups: int, capacity: int = CAPACITY) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and ``offset`` using best-fit decreasing within its group.

    Existing columns with those two names are replaced; all others are preserved. Chunks of equal length are
    ordered by row hash, so the result does not depend on how the input is partitioned.
    """
    payload = pieces.drop("sequence_id", "offset")
    bucketed = payload.select(
        struct("*").alias("piece"), "length", xxhash64("*").alias("draw")
    )
    bucketed = bucketed.withColumn("group", pmod("draw", lit(groups)).cast("int"))

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_group = sequences = None
        for batch in batches:
            assignments = np.zeros((2, len(batch)), np.int64)
            for row, (group, length) in enumerate(
                zip(batch["group"].to_pylist(), batch["length"].to_pylist())
            ):
                if group != current_group:
                    current_group = group
                    sequences = OpenSequences(capacity)
                sequence_index, offset = sequences.place(length)
                assignments[:, row] = sequence_index * groups + group, offset
            yield pa.record_batch(
                {
                    "piece": batch["piece"],
                    "sequence_id": assignments[0],
                    "offset": assignments[1],
                }
            )

    ordered = bucketed.repartitionById(groups, "group").sortWithinPartitions(
        "group", desc("length"), "draw"
    )
    assignment_fields = [
        StructField("sequence_id", LongType()),
        StructField("offset", LongType()),
    ]
    packed = ordered.mapInArrow(
        pack_partition, StructType([bucketed.schema["piece"], *assignment_fields])
    )
    return packed.select("piece.*", "sequence_id", "offset")


def pack_documents(
    documents: DataFrame, vocabulary: str, end_id: int, capacity: int = CAPACITY
) -> DataFrame:
    """Run :func:`tokenise_and_chunk`, :func:`pack` only the keys and lengths, then join the token ids back."""
    join_key = expr(
        "unhex(sha2(concat(binary(to_json(struct(doc_id, piece))), ids), 256))"
    )
    chunks = save_scratch_table(
        tokenise_and_chunk(documents, vocabulary, end_id, capacity).withColumn(
            "key", join_key
        ),
        "pieces",
    )
    assignments = pack(
        chunks.select("key", "length"),
        compute_group_count(chunks, PIECES_PER_GROUP),
        capacity,
    ).drop("length")
    # Duplicate rows yield identical chunks with the same key, each with its own assignment. Deduplicate to avoid fan-out.
    return (
        chunks.dropDuplicates(["key"])
        .join(assignments.hint("merge"), "key")
        .drop("key")
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence: its ``ids``, and its chunks' ``doc_ids`` and ``offsets`` for attention masks."""
    grouped = packed.groupBy("sequence_id").agg(
        *named(parts="sort_array(collect_list(struct(offset, doc_id, ids)))")
    )
    return grouped.selectExpr(
        "sequence_id",
        "aggregate(parts.ids, binary(''), (joined, ids) -> concat(joined, ids)) AS ids",
        "parts.doc_id AS doc_ids",
        "parts.offset AS offsets",
    )
