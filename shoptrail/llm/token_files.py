"""Store a tokenised corpus as Re-Pair compressed shards with random access to individual documents.

``<location>/shards`` is a Parquet table with one row per shard, holding its document ids, token counts and
:class:`~shoptrail.llm.grammar.Grammar` (as little-endian binary columns). ``<location>/manifest.json`` is written
last and records the global token offset of each write partition.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import xxhash64

from shoptrail.llm import arrays, grammar, texts, tokens
from shoptrail.sources import files

SHARD_TOKENS = 1 << 20

SHARD_SCHEMA = (
    "part int, start bigint, n_tokens bigint, first_doc_id bigint, last_doc_id bigint, doc_ids array<bigint>, "
    "doc_tokens array<bigint>, terminals binary, rules binary, rule_lengths binary, sequence binary"
)

# Rows are large, so the Parquet writer must start its size checks at the first row.
_WRITER_OPTIONS = {
    "parquet.block.size": 16 << 20,
    "parquet.page.size.row.check.min": 1,
    "parquet.enable.dictionary": "false",
}


def write_tokens(
    documents: DataFrame,
    location: str,
    vocabulary: str,
    end_id: int,
    shard_tokens: int = SHARD_TOKENS,
) -> None:
    """Tokenise each row, append ``end_id`` and write the token ids in ascending ``doc_id`` order to a new location.

    Empty and null texts encode to just ``end_id``. Every row is a separate document: null ids sort first, and
    duplicate ids are ordered by text hash. Each shard holds whole documents totalling about ``shard_tokens`` tokens.
    """
    spark = documents.sparkSession
    encode = tokens.encoder(spark, vocabulary, end_id)

    def compress_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        partition_id = TaskContext.get().partitionId()
        tokens_written = 0
        for batch in batches:
            batch_tokens, offsets = encode(batch["text"])
            for start, end in arrays.chunk_ranges(offsets, shard_tokens):
                doc_ids, token_ids = (
                    batch["doc_id"][start:end].to_pylist(),
                    batch_tokens[offsets[start] : offsets[end]],
                )
                shard = {
                    name: values.tobytes()
                    for name, values in vars(grammar.compress(token_ids)).items()
                }
                shard |= {
                    "part": partition_id,
                    "start": tokens_written,
                    "n_tokens": len(token_ids),
                }
                shard |= {"first_doc_id": doc_ids[0], "last_doc_id": doc_ids[-1]}
                shard |= {
                    "doc_ids": doc_ids,
                    "doc_tokens": np.diff(offsets[start : end + 1]),
                }
                tokens_written += len(token_ids)
                yield {name: [value] for name, value in shard.items()}

    sort_cols = ["doc_id", "tie_break"]
    keyed = texts.select_id_and_text(documents).withColumn(
        "tie_break", xxhash64("text")
    )
    sorted_docs = keyed.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
    shards = texts.map_partitions(
        sorted_docs, compress_partition, SHARD_SCHEMA, tokens.SLICE_BYTES
    )
    shards.write.options(**_WRITER_OPTIONS).parquet(f"{location}/shards")

    totals = dict(
        _read_shards(spark, location).groupBy("part").sum("n_tokens").collect()
    )
    starts = arrays.sizes_to_offsets(
        [totals.get(part, 0) for part in range(max(totals, default=-1) + 1)]
    ).tolist()
    manifest = {"end_id": end_id, "n_tokens": starts[-1], "part_starts": starts[:-1]}
    files.write_json(spark, f"{location}/manifest.json", manifest, replace=False)


def read_tokens(
    spark: SparkSession, location: str, id_range: tuple[int, int] | None = None
) -> DataFrame:
    """Decode all documents, or only those whose ids are in the inclusive ``id_range``.

    Returns ``doc_id``, ``start`` (the document's global token offset), ``n_tokens`` and ``ids`` (little-endian
    uint32 token ids). Partial output from an interrupted write is treated as missing.
    """
    partition_offsets = np.array(
        files.read_json(spark, f"{location}/manifest.json")["part_starts"], np.int64
    )
    shards = _read_shards(spark, location)
    if id_range:
        low, high = id_range
        shards = shards.where(
            f"last_doc_id >= {low} AND (first_doc_id IS NULL OR first_doc_id <= {high})"
        )

    def decode_batch(batch: pa.RecordBatch) -> Iterator[dict]:
        for shard in batch.to_pylist():
            doc_ids = shard["doc_ids"]
            selected = [
                i
                for i, key in enumerate(doc_ids)
                if not id_range or key is not None and low <= key <= high
            ]
            if selected:
                offsets = arrays.sizes_to_offsets(shard["doc_tokens"])[
                    selected[0] : selected[-1] + 2
                ]
                yield {
                    "doc_id": doc_ids[selected[0] : selected[-1] + 1],
                    "start": partition_offsets[shard["part"]]
                    + shard["start"]
                    + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": texts.as_binary(
                        _decode_grammar(shard).expand(offsets[0], offsets[-1]),
                        offsets - offsets[0],
                    ),
                }

    schema = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    return texts.map_slices(shards, decode_batch, schema, column="sequence")


def _read_shards(spark: SparkSession, location: str) -> DataFrame:
    return spark.read.schema(SHARD_SCHEMA).parquet(f"{location}/shards")


def _decode_grammar(shard: dict) -> grammar.Grammar:
    terminals, rule_lengths = (
        np.frombuffer(shard[name], "<u4") for name in ("terminals", "rule_lengths")
    )
    dtype = grammar.symbol_dtype(len(terminals) + len(rule_lengths))
    rules, sequence = (
        np.frombuffer(shard[name], dtype) for name in ("rules", "sequence")
    )
    return grammar.Grammar(terminals, rules.reshape(-1, 2), rule_lengths, sequence)
