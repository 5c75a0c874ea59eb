"""Near-duplicate document detection using an inverted-index join on MinHash signature coordinates.

Each distinct shingle set is indexed under every (coordinate, value) pair in its signature. Two sets are a candidate
pair if they collide in at least a threshold number of these posting lists. Prefix filtering guarantees that such a
pair also collides in one of the few shortest lists of each set, so only those are merged; the long lists are skipped,
and their collisions are counted by comparing signatures (Li, Lu and Lu, "Efficient merging and filtering algorithms
for approximate string searches", 2008). Candidates are verified against their full shingle sets.
"""

import math
from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import expr, row_number

from shoptrail.functions import named
from shoptrail.llm import arrays, linking, postings, texts
from shoptrail.sources.scratch import save_scratch_table

SHINGLE_WORDS = 5
SIMILARITY_THRESHOLD = 0.8
NUM_HASHES = 64

# Probability that a pair exactly at the similarity threshold has too few collisions. Far lower for more similar pairs.
FALSE_NEGATIVE_RATE = 1e-7


def shingle_sets(column: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text as a flat array, with per-text offsets."""
    hashes, offsets = texts.hash_shingles(texts.split_on_whitespace(column), width)
    for start, end in pairwise(offsets.tolist()):
        hashes[start:end].sort()
    is_first_occurrence = np.ones(len(hashes) + 1, dtype=bool)
    is_first_occurrence[1:-1] = hashes[1:] != hashes[:-1]
    is_first_occurrence[offsets] = True
    unique_indices = np.flatnonzero(is_first_occurrence[:-1])
    return hashes[unique_indices], np.searchsorted(unique_indices, offsets)


def signatures(hashes: np.ndarray, offsets: np.ndarray, coordinates: int) -> np.ndarray:
    """Compute one MinHash signature row per set: its minimum under each permutation. Empty sets get all zeros."""
    result = np.zeros((coordinates, len(offsets) - 1), np.uint64)
    non_empty = np.flatnonzero(np.diff(offsets))
    permuted = np.empty_like(hashes)
    for row, multiplier in zip(result, arrays.random_uint64(coordinates, seed=1) | 1):
        row[non_empty] = np.minimum.reduceat(
            np.multiply(hashes, multiplier, out=permuted), offsets[non_empty]
        )
    return np.ascontiguousarray(result.T)


def match_threshold(
    similarity: float,
    coordinates: int,
    false_negative_rate: float = FALSE_NEGATIVE_RATE,
) -> int:
    """Return the highest collision threshold that meets ``false_negative_rate`` at this similarity, but at least 1."""
    probabilities = (
        math.comb(coordinates, collisions)
        * similarity**collisions
        * (1 - similarity) ** (coordinates - collisions)
        for collisions in range(coordinates)
    )
    return max(
        1,
        sum(
            cumulative <= false_negative_rate
            for cumulative in accumulate(probabilities)
        ),
    )


class SetComparer:
    """Filters candidate pairs by signature collisions and verifies them against the full shingle sets."""

    def __init__(
        self, column: pa.Array, width: int, coordinates: int, similarity: float
    ):
        hashes, self._bounds = shingle_sets(column, width)
        self._signatures = signatures(hashes, self._bounds, coordinates)
        self._threshold = match_threshold(similarity, coordinates)
        self._ratio = Fraction(similarity).limit_denominator()
        self._shingles = pa.array(hashes).dictionary_encode().indices.to_numpy()
        doc_frequencies = np.bincount(self._shingles)
        self._sizes = np.diff(self._bounds)
        self._shared = np.diff(
            arrays.sizes_to_offsets(doc_frequencies[self._shingles] > 1)[self._bounds]
        )
        self._in_probe = np.zeros(len(doc_frequencies), dtype=bool)

    def _enough(
        self, overlap: np.ndarray, probe: int, candidates: np.ndarray
    ) -> np.ndarray:
        union = self._sizes[probe] + self._sizes[candidates] - overlap
        return self._ratio.denominator * overlap >= self._ratio.numerator * union

    def shortlist(self, probe: int, candidates: np.ndarray) -> np.ndarray:
        """Return candidates that meet the collision threshold, pruning pairs with too many single-document shingles."""
        candidates = candidates[
            self._enough(
                np.minimum(self._shared[probe], self._shared[candidates]),
                probe,
                candidates,
            )
        ]
        collisions = np.count_nonzero(
            self._signatures[candidates] == self._signatures[probe], axis=1
        )
        return candidates[
            np.argsort(-collisions)[: np.count_nonzero(collisions >= self._threshold)]
        ]

    def confirm(self, probe: int, candidates: np.ndarray) -> np.ndarray:
        """Return a mask of the candidates that meet the Jaccard similarity threshold, using integer arithmetic."""
        probe_shingles = self._shingles[self._bounds[probe] : self._bounds[probe + 1]]
        sizes = self._sizes[candidates]
        self._in_probe[probe_shingles] = True
        matches = self._in_probe[
            self._shingles[arrays.ranges(self._bounds[candidates], sizes)]
        ]
        self._in_probe[probe_shingles] = False
        return self._enough(
            np.add.reduceat(
                matches, arrays.sizes_to_offsets(sizes)[:-1], dtype=np.int64
            ),
            probe,
            candidates,
        )


def find_duplicate_groups(
    documents: DataFrame,
    similarity: float = SIMILARITY_THRESHOLD,
    width: int = SHINGLE_WORDS,
    coordinates: int = NUM_HASHES,
    block_weight: int = linking.BLOCK_BYTES,
) -> DataFrame:
    """Assign each row to a connected component, linking documents with Jaccard similarity of at least ``similarity``.

    Texts are split on ASCII whitespace, with A to Z lowercased. A text of fewer than ``width`` words is one
    shingle. Returns ``doc_id``, ``doc_key``, ``n_shingles``, ``component_id`` (the group's smallest id) and ``kept``.
    Texts without words and rows with a null id are never linked and always kept; the latter get a null component.
    Rows that share an id form one node with the edges of all their texts, and are kept or dropped together.
    """
    if not 0 < similarity <= 1:
        raise ValueError("similarity must be above 0 and at most 1")
    corpus = texts.with_doc_key(documents)
    sketches = save_scratch_table(
        _compute_signatures(corpus, width, coordinates), "signatures"
    )
    eligible = sketches.where("n_shingles > 0 AND doc_id IS NOT NULL")
    distinct_sets = eligible.groupBy("digest").agg(
        *named(first="min(struct(doc_id, doc_key))", signature="first(signature)")
    )
    distinct_sets = save_scratch_table(
        distinct_sets.select("digest", "first.*", "signature"), "distinct-sets"
    )

    prefixes = _build_prefix_postings(
        distinct_sets, coordinates, match_threshold(similarity, coordinates)
    )
    comparer_factory = partial(
        SetComparer, width=width, coordinates=coordinates, similarity=similarity
    )
    near_edges = linking.build_verified_edges(
        prefixes, corpus.where("doc_id IS NOT NULL"), comparer_factory, block_weight
    )
    exact_edges = eligible.selectExpr("digest", "doc_id AS a").join(
        distinct_sets.selectExpr("digest", "doc_id AS b"), "digest"
    )
    components = sketches.join(
        linking.assign_component_ids(near_edges.union(exact_edges.drop("digest"))),
        "doc_id",
        "left",
    )
    components = components.selectExpr(
        "doc_id",
        "doc_key",
        "n_shingles",
        "coalesce(component_id, doc_id) AS component_id",
    )
    return components.withColumn("kept", expr("doc_id <=> component_id"))


def drop_near_duplicates(
    documents: DataFrame, similarity: float = SIMILARITY_THRESHOLD
) -> DataFrame:
    """Return the input rows that :func:`find_duplicate_groups` marks as kept, with all columns unchanged."""
    duplicate_ids = (
        find_duplicate_groups(documents, similarity).where("NOT kept").select("doc_id")
    )
    return documents.join(
        duplicate_ids, documents["doc_id"] == duplicate_ids["doc_id"], "left_anti"
    )


def _compute_signatures(corpus: DataFrame, width: int, coordinates: int) -> DataFrame:
    def sketch_batch(batch: pa.RecordBatch) -> Iterator[dict]:
        hashes, offsets = shingle_sets(batch["text"], width)
        yield {
            "doc_id": batch["doc_id"],
            "doc_key": batch["doc_key"],
            "n_shingles": np.diff(offsets),
            "digest": [
                xxhash.xxh3_128_digest(hashes[start:end])
                for start, end in pairwise(offsets.tolist())
            ],
            "signature": [
                row.tobytes() for row in signatures(hashes, offsets, coordinates)
            ],
        }

    schema = "doc_id bigint, doc_key bigint, n_shingles bigint, digest binary, signature binary"
    return texts.map_slices(corpus, sketch_batch, schema)


def _build_prefix_postings(
    distinct_sets: DataFrame, coordinates: int, threshold: int
) -> DataFrame:
    """Return each set's postings, excluding its ``threshold - 1`` longest posting lists and any singleton lists."""

    def emit_postings(batch: pa.RecordBatch) -> Iterator[dict]:
        minhashes = (
            texts.as_bytes(batch["signature"])[0]
            .copy()
            .view(np.uint64)
            .reshape(-1, coordinates)
        )
        keys = (
            (minhashes ^ arrays.random_uint64(coordinates, seed=2))
            .ravel()
            .view(np.int64)
        )
        doc_keys = np.repeat(batch["doc_key"].to_numpy(), coordinates)
        yield {
            "key": keys,
            "doc_key": doc_keys,
            "repeat": postings.rank_local_duplicates(keys),
        }

    schema = "key bigint, doc_key bigint, repeat int"
    all_postings = texts.map_slices(
        distinct_sets.select("doc_key", "signature"),
        emit_postings,
        schema,
        column="signature",
    )
    shared = (
        postings.recurring(all_postings)
        .groupBy("doc_key")
        .agg(*named(keys="collect_list(key)", n_shared="count(*)"))
    )
    shared = shared.where(f"n_shared >= {threshold}").selectExpr(
        "doc_key", "n_shared", "explode(keys) AS key"
    )
    shared = save_scratch_table(shared, "shared-coordinates")

    frequency_window = Window.partitionBy("doc_key").orderBy("count", "key")
    ranked = shared.join(
        postings.materialize_for_skew_join(shared.groupBy("key").count()), "key"
    )
    ranked = ranked.withColumn("place", row_number().over(frequency_window))
    prefixes = ranked.where(f"place <= n_shared - {threshold} + 1 AND count > 1")
    return save_scratch_table(
        prefixes.selectExpr("key", "doc_key", "-n_shared AS rank"), "prefixes"
    )
