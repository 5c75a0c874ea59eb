"""Links similar documents that share a posting list, without materializing candidate pairs.

Posting lists with the same leader (representative document) form a neighbourhood, so a text is shuffled once per
neighbourhood instead of once per list. Each task compares the members of a block, skips pairs that are already
connected, and emits one edge per member. A neighbourhood too large for one task is hash-partitioned into blocks, with
the leader replicated to each. Members connected to the leader need not be compared with each other, so a large
cluster of near-duplicates takes linear time. The remaining members are then compared with all others, one pair of
blocks at a time, so that no connection is missed.
"""

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from shoptrail.functions import named
from shoptrail.llm import arrays, texts
from shoptrail.llm.postings import materialize_for_skew_join
from shoptrail.operators.components import connected_components
from shoptrail.sources.scratch import save_scratch_table

# Target block size. Each row counts as its text bytes plus a fixed overhead for its comparisons.
BLOCK_BYTES = 2 << 20
_ROW_BYTES = "octet_length(text) + 1024"


class Comparer(Protocol):
    """Compares the texts in a batch, identified by row index."""

    def shortlist(self, probe: int, candidates: np.ndarray) -> np.ndarray:
        """Return the candidates that pass the cheap prefilters, most likely matches first."""

    def confirm(self, probe: int, candidates: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the candidates verified to match the probe."""


def build_verified_edges(
    postings: DataFrame,
    documents: DataFrame,
    make_comparer: Callable[[pa.Array], Comparer],
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return edges ``a``, ``b`` between ids, with the same connectivity as all verified pairs in the posting lists.

    ``postings`` has ``key``, ``doc_key`` and ``rank``, which should be low for representative members; it is read
    twice. ``documents`` has ``doc_key``, ``doc_id`` and ``text``.
    """
    leaders = postings.groupBy("key").agg(
        *named(leader="min(struct(rank, doc_key)).doc_key", size="count(*)")
    )
    grouped = postings.join(
        materialize_for_skew_join(leaders.where("size > 1")), "key"
    ).groupBy("leader", "doc_key")
    members = documents.join(
        materialize_for_skew_join(grouped.agg(*named(keys="collect_set(key)"))),
        "doc_key",
    )
    members = members.dropDuplicates(["leader", "doc_key", "doc_id"]).selectExpr(
        "*", f"{_ROW_BYTES} AS weight"
    )
    members = save_scratch_table(members, "neighbourhoods")

    block_counts = materialize_for_skew_join(
        members.groupBy("leader").agg(
            *named(blocks=f"ceil(sum(weight) / {block_bytes})")
        )
    )
    block_ids = "if(doc_key = leader, sequence(0L, blocks - 1), array(pmod(xxhash64(doc_key), blocks)))"
    blocks = members.join(block_counts, "leader").selectExpr(
        "*", f"explode({block_ids}) AS block", "doc_id AS part"
    )
    first_pass = save_scratch_table(
        _compare_blocks(blocks.withColumn("partner", col("block")), make_comparer),
        "block-links",
    )
    edges = first_pass.selectExpr("doc_id AS a", "part AS b")
    if (skewed_leaders := block_counts.where("blocks > 1").select("leader")).isEmpty():
        return edges

    join_keys = ["leader", "doc_key", "doc_id"]
    skewed = save_scratch_table(
        members.join(skewed_leaders, "leader").join(
            first_pass.dropDuplicates(join_keys), join_keys
        ),
        "crowds",
    )
    n_non_core, n_core = (
        f"ceil(sum(if({predicate}, weight, 0)) / {block_bytes})"
        for predicate in ("NOT in_core", "in_core")
    )
    blocks = skewed.join(
        materialize_for_skew_join(
            skewed.groupBy("leader").agg(*named(loose=n_non_core, core=n_core))
        ),
        "leader",
    )
    blocks = blocks.where("loose > 0").selectExpr(
        "*",
        "if(in_core, loose + pmod(xxhash64(doc_key), core), pmod(xxhash64(doc_key), loose)) AS block",
        "explode(sequence(0L, loose - 1 + if(in_core, 0, core))) AS partner",
    )
    return edges.union(
        _compare_blocks(blocks, make_comparer).selectExpr("doc_id AS a", "part AS b")
    )


def assign_component_ids(edges: DataFrame) -> DataFrame:
    """Map each linked ``doc_id`` to its ``component_id``, the smallest id in its connected component."""
    components = connected_components(edges.where("a != b"))
    min_ids = materialize_for_skew_join(
        components.groupBy("component").agg(*named(component_id="min(node)"))
    )
    return components.join(min_ids, "component").selectExpr(
        "node AS doc_id", "component_id"
    )


def _compare_blocks(
    blocks: DataFrame, make_comparer: Callable[[pa.Array], Comparer]
) -> DataFrame:
    """Compare each ``block`` with its ``partner``. Rows with the same ``part`` (component id) are already connected."""

    def compare_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in texts.rebatch_by_key(batches, "tile"):
            labels, in_core = _merge_components(batch, make_comparer(batch["text"]))
            yield {
                **{name: batch[name] for name in ("leader", "doc_key", "doc_id")},
                "part": labels,
                "in_core": in_core,
            }

    tiles = blocks.selectExpr(
        "xxhash64(leader, least(block, partner), greatest(block, partner)) AS tile",
        "block >= partner AS probes",
        "block <= partner AS indexed",
        *("leader", "doc_key", "doc_id", "part", "keys", "text"),
    )
    # A tile (pair of blocks) is CPU-heavy for its size, so set the partition count to prevent AQE from coalescing.
    n_partitions = int(blocks.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sorted_tiles = tiles.repartition(n_partitions, "tile").sortWithinPartitions(
        "tile", "probes", expr("doc_key != leader")
    )
    schema = (
        "leader bigint, doc_key bigint, doc_id bigint, part bigint, in_core boolean"
    )
    return texts.map_partitions(sorted_tiles, compare_partition, schema)


def _merge_components(
    batch: pa.RecordBatch, comparer: Comparer
) -> tuple[np.ndarray, np.ndarray]:
    """Merge matching rows within each tile. Return each row's component label and whether it is the leader's."""
    is_probe, is_indexed = (
        batch[name].to_numpy(zero_copy_only=False) for name in ("probes", "indexed")
    )
    is_leader = batch["doc_key"].to_numpy() == batch["leader"].to_numpy()
    labels = batch["part"].to_numpy().copy()
    tiles = batch["tile"].to_numpy()
    in_core = np.zeros(len(batch), dtype=bool)

    key_offsets = arrays.sizes_to_offsets(batch["keys"].value_lengths().to_numpy())
    rows = arrays.parent_indices(key_offsets)
    keys = batch["keys"].flatten().to_numpy() ^ tiles[rows]
    order = np.argsort(keys, kind="stable")
    posting_rows = rows[order]
    list_starts = np.searchsorted(keys[order], keys)
    n_preceding = np.argsort(order) - list_starts

    for start, end in pairwise(arrays.run_offsets(tiles).tolist()):
        tile_labels = labels[start:end]
        for probe in (start + 1 + np.flatnonzero(is_probe[start + 1 : end])).tolist():
            key_slice = slice(key_offsets[probe], key_offsets[probe + 1])
            shares_key = np.zeros(end - start, dtype=bool)
            shares_key[
                posting_rows[
                    arrays.ranges(list_starts[key_slice], n_preceding[key_slice])
                ]
                - start
            ] = True
            candidates = comparer.shortlist(
                probe,
                start
                + np.flatnonzero(
                    shares_key & is_indexed[start:end] & (tile_labels != labels[probe])
                ),
            )
            chunk_size = 1
            while len(candidates):
                chunk = candidates[:chunk_size]
                candidates = candidates[chunk_size:]
                for matched_row in chunk[comparer.confirm(probe, chunk)].tolist():
                    tile_labels[tile_labels == labels[probe]] = labels[matched_row]
                candidates = candidates[labels[candidates] != labels[probe]]
                chunk_size = 8 * chunk_size
        if is_leader[start]:
            in_core[start:end] = tile_labels == tile_labels[0]
            tile_labels[in_core[start:end]] = batch["doc_id"][start].as_py()
    return labels, in_core
