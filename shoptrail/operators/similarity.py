"""Cosine similarity between users: a full matrix for a sample, and a threshold similarity join over all users."""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shoptrail import defaults
from shoptrail.functions import named
from shoptrail.functions.vectors import cosine
from shoptrail.operators import cells
from shoptrail.operators.scaling import normalize_for_cosine
from shoptrail.schemas import UNIT_VECTOR_COLUMNS

# The matrix is computed in square tiles of TILE_SIDE users per side, with at most TILES_PER_TASK tiles per task.
TILE_SIDE = 256
TILES_PER_TASK = 256


def similarity_matrix(
    vectors: DataFrame, size: int = defaults.SAMPLE_SIZE
) -> DataFrame:
    """Compute the cosine similarity matrix of the first ``size`` vectors by ``sample_no``.

    Returns one row per ordered pair, including the diagonal. Each vector is replicated to the tiles in its row
    and column, which balances the load and avoids a broadcast at any size.
    """
    num_blocks = math.ceil(size / TILE_SIDE)
    parallelism = vectors.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        min(parallelism, num_blocks * num_blocks),
        math.ceil(num_blocks * num_blocks / TILES_PER_TASK),
    )
    users = normalize_for_cosine(
        vectors.where(f"sample_no <= {size}"), ["sample_no"]
    ).select(
        *named(
            member="struct(*)",
            own_band=f"int((sample_no - 1) DIV {TILE_SIDE})",
            other_band=f"explode(sequence(0, {num_blocks - 1}))",
        )
    )
    left = users.selectExpr(
        "member AS a", f"own_band * {num_blocks} + other_band AS tile"
    )
    right = users.selectExpr(
        "member AS b", f"other_band * {num_blocks} + own_band AS tile"
    )
    pairs = left.repartition(num_partitions, "tile").join(
        right.repartition(num_partitions, "tile").hint("shuffle_hash"), "tile"
    )
    return pairs.select(
        *named(
            row_no="a.sample_no",
            col_no="b.sample_no",
            user_a="a.user_id",
            user_b="b.user_id",
            similarity=cosine(
                [f"a.{unit}" for unit in UNIT_VECTOR_COLUMNS],
                [f"b.{unit}" for unit in UNIT_VECTOR_COLUMNS],
            ),
        )
    )


def similar_pairs(
    vectors: DataFrame,
    similarity: float = defaults.LOOKALIKE_SIMILARITY,
    cell_size: int = cells.CELL_SIZE,
) -> DataFrame:
    """Return the unique user pairs (``user_a < user_b``) with cosine similarity of at least ``similarity``.

    Only users in neighbouring cells are compared. The output can be very large when many users are similar;
    in that case, use :func:`shoptrail.operators.lookalikes.lookalike_groups`, which returns one row per user.
    """
    if similarity <= 0:
        raise ValueError("The least similarity of a pair must be above 0")
    layout, users = cells.plan_cells(vectors, cell_size)
    replicated_df = cells.replicate_to_nearby_cells(
        layout, users.where(f"direction != {cells.ZERO_VECTOR}"), similarity
    )
    schema = "user_a bigint, user_b bigint, similarity double"
    return cells.map_visits(
        layout, replicated_df, partial(_pairs_in_cell, similarity), schema
    )


def _pairs_in_cell(
    similarity: float, living: pa.RecordBatch, visitors: cells.Batches
) -> cells.Batches:
    """Yield the similar pairs in one cell. Identical vectors are grouped so that their similarities compress well."""
    living, _ = cells.group_duplicates(living)
    cell_index = cells.CellIndex(cells.direction_matrix(living))
    indexed_ids = living["user_id"].to_numpy()

    def find_pairs(queries: pa.RecordBatch, is_self_join: bool) -> cells.Batches:
        query_ids = queries["user_id"].to_numpy()
        thresholds = np.full(len(queries), similarity)
        for query_idx, match_idx, cosines in cell_index.matches(
            cells.direction_matrix(queries),
            thresholds,
            cells.similarity_to_radius(thresholds),
        ):
            left_ids = query_ids[query_idx]
            right_ids = indexed_ids[match_idx]
            pair_idx = (
                np.flatnonzero((query_idx < match_idx) & (left_ids != right_ids))
                if is_self_join
                else np.arange(len(query_idx))
            )
            # Sort each user's lower-id matches before the higher-id ones, so one id column always has a run of equal values.
            run_key = 2 * query_idx[pair_idx] + (
                left_ids[pair_idx] < right_ids[pair_idx]
            )
            pair_idx = pair_idx[np.argsort(run_key * len(living) + match_idx[pair_idx])]
            left_ids = left_ids[pair_idx]
            right_ids = right_ids[pair_idx]
            yield pa.record_batch(
                {
                    "user_a": np.minimum(left_ids, right_ids),
                    "user_b": np.maximum(left_ids, right_ids),
                    "similarity": cosines[pair_idx],
                }
            )

    yield from find_pairs(living, is_self_join=True)
    for batch in visitors:
        yield from find_pairs(cells.group_duplicates(batch)[0], is_self_join=False)
