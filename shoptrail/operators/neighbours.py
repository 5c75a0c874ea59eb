"""A k-nearest-neighbour self-join that finds each user's most similar users in three shuffles.

1. Within its own cell, each vector gets a lower bound (``floor``) on the cosine similarity of its top k.
   Identical vectors in a cell are deduplicated into one query, so duplicates add no search cost.
2. Each query probes every cell that could hold a match at or above its bound, and takes the top k from each.
   When many vectors are tied, only the cells holding their lowest ids need to be probed.
3. The candidates from all probes are merged.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shoptrail import defaults
from shoptrail.functions import named
from shoptrail.operators import cells

# Similarities are rounded to this step for ranking, and ties are broken by lowest user id.
TIE_STEP = 1e-9

# An approximate query probes its own cell and at most this many of the nearest regions.
APPROXIMATE_PROBES = 8

# Number of lowest-id users sent to every task, along with the minimum id of each cell.
KNOWN_USERS = 16_384

# Approximate number of nearby vectors used to compute a query's similarity lower bound.
FLOOR_BOX = 512

# A task prunes its candidates to the top k per query each time it buffers this many more.
MAX_HELD_FINDS = 500_000

# ``copies`` lists the users a query represents, and is only set on the probe of the query's own cell.
_QUERIES = """cell int, visitor boolean, user_id bigint, direction array<double>, floor double,
    copies array<bigint>"""
_FINDS = """query bigint, copies array<bigint>,
    finds array<struct<place: bigint, user_id: bigint, similarity: double>>"""


def neighbour_lists(
    vectors: DataFrame,
    count: int = defaults.NUM_NEIGHBOURS,
    probes: int | None = None,
    cell_size: int = cells.CELL_SIZE,
) -> DataFrame:
    """Return rows of ``users`` (at most one cell's worth) that share the same ``neighbours``, most similar first.

    Results are exact unless ``probes`` limits the number of regions searched per query, which bounds the work per user
    but misses a few of the more distant neighbours.
    """
    # A query also matches its own users, so keep one extra candidate.
    keep = count + 1
    layout, users = cells.plan_cells(vectors, cell_size)
    router = _QueryRouter(layout, users, keep, probes)
    queries = cells.map_cells(
        layout, users, partial(_route_queries, router, keep), _QUERIES
    )
    candidates = cells.map_visits(layout, queries, partial(_search_cell, keep), _FINDS)
    merge_exprs = named(
        copies="flatten(collect_list(copies))",
        finds=f"slice(sort_array(flatten(collect_list(finds))), 1, {keep})",
    )
    self_match_singletons = (
        "transform(array_intersect(finds.user_id, copies), user_id -> array(user_id))"
    )
    remaining_duplicates = "array_except(copies, finds.user_id)"
    return (
        candidates.groupBy("query")
        .agg(*merge_exprs)
        .selectExpr(
            "finds",
            f"explode(array_append({self_match_singletons}, {remaining_duplicates})) AS users",
        )
        .where("size(users) > 0")
        .selectExpr(
            "users",
            f"slice(filter(finds, find -> find.user_id != users[0]), 1, {count}) AS neighbours",
        )
    )


def nearest_neighbours(
    vectors: DataFrame,
    count: int = defaults.NUM_NEIGHBOURS,
    probes: int | None = None,
    cell_size: int = cells.CELL_SIZE,
) -> DataFrame:
    """Explode :func:`neighbour_lists` into one row per user and neighbour, ranked from 1."""
    return (
        neighbour_lists(vectors, count, probes, cell_size)
        .selectExpr("explode(users) AS user_id", "neighbours")
        .selectExpr("user_id", "posexplode(neighbours)")
        .select(
            "user_id",
            *named(
                neighbour_rank="pos + 1",
                neighbour_id="col.user_id",
                similarity="col.similarity",
            ),
        )
    )


def _similarity_lower_bounds(vectors: np.ndarray, keep: int) -> np.ndarray:
    """Return a lower bound on the cosine similarity of each vector's top ``keep`` matches, allowing for ties."""
    lower_bounds = np.full(len(vectors), -np.inf)
    for leaf_rows in cells.CellIndex(vectors, max(FLOOR_BOX, 2 * keep)).boxes.members:
        if len(leaf_rows) >= keep:
            cosines = vectors[leaf_rows] @ vectors[leaf_rows].T
            lower_bounds[leaf_rows] = (
                np.partition(cosines, -keep, axis=1)[:, -keep] - 1.01 * TIE_STEP
            )
    return lower_bounds


def _has_top_ties(lower_bounds: np.ndarray) -> np.ndarray:
    return lower_bounds > 1 - 2 * TIE_STEP


class _QueryRouter:
    """Selects the cells that each query probes.

    If enough of the collected lowest-id users tie at maximum similarity, no higher id can enter a query's top k, so
    cells with only higher ids are pruned. This only saves probes when there are more than ``keep`` cells.
    """

    def __init__(
        self, layout: cells.CellLayout, users: DataFrame, keep: int, probes: int | None
    ):
        self._layout = layout
        self._keep = keep
        self._probes = probes
        self._known = None
        if probes is None and layout.cells > keep:
            self._known = pa.concat_batches(
                users.orderBy("user_id").limit(KNOWN_USERS).toArrow().to_batches()
            )
            min_ids = users.groupBy("cell").min("user_id").toArrow()
            self._lowest_ids = np.full(layout.cells, np.iinfo(np.int64).max)
            self._lowest_ids[min_ids[0].to_numpy()] = min_ids[1].to_numpy()

    def visits(
        self, vectors: np.ndarray, lower_bounds: np.ndarray, source_cell: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return (query row, target cell) pairs. Every query probes its own cell to guarantee a full neighbour list."""
        radii = cells.similarity_to_radius(lower_bounds)
        if self._probes is not None and np.isfinite(lower_bounds).all():
            rows, targets = self._layout.nearest(vectors, radii, self._probes)
        elif self._known is not None and _has_top_ties(lower_bounds).any():
            rows, targets = self._layout.in_reach(
                vectors,
                radii,
                self._lowest_ids,
                self._highest_ids(vectors, lower_bounds),
            )
        else:
            rows, targets = self._layout.in_reach(vectors, radii)
        is_remote = targets != source_cell
        local_targets = np.full(len(vectors), source_cell, np.int32)
        return (
            np.r_[np.arange(len(vectors)), rows[is_remote]],
            np.r_[local_targets, targets[is_remote]],
        )

    def _highest_ids(self, vectors: np.ndarray, lower_bounds: np.ndarray) -> np.ndarray:
        """Return an upper bound on the user ids in each query's top k."""
        tied_rows = np.flatnonzero(_has_top_ties(lower_bounds))
        search = _TopKSearch(self._known, self._keep)
        top_k = _select_top_k(
            list(search.lowest_ids_first(vectors, lower_bounds, tied_rows)), self._keep
        )
        is_last = (
            np.arange(len(top_k.query)) - np.searchsorted(top_k.query, top_k.query)
            == self._keep - 1
        )
        is_cutoff = is_last & (_similarity_sort_key(top_k.cosine) == 0)
        max_ids = np.full(len(vectors), np.iinfo(np.int64).max)
        max_ids[top_k.query[is_cutoff]] = top_k.user_id[is_cutoff]
        return max_ids


def _route_queries(
    routes: _QueryRouter, keep: int, users: pa.RecordBatch
) -> cells.Batches:
    source_cell = users["cell"][0].as_py()
    users, group_starts = cells.group_duplicates(users)
    offsets = np.r_[group_starts, len(users)]
    duplicate_ids = pa.ListArray.from_arrays(offsets, users["user_id"])

    # Among duplicate vectors, only the lowest ids can be selected as neighbours.
    duplicate_rank = np.arange(len(users)) - np.repeat(group_starts, np.diff(offsets))
    candidates = users.filter(duplicate_rank < keep)
    lower_bounds = _similarity_lower_bounds(cells.direction_matrix(candidates), keep)[
        duplicate_rank[duplicate_rank < keep] == 0
    ]
    yield pa.record_batch(
        {
            "cell": candidates["cell"],
            "visitor": np.zeros(len(candidates), dtype=bool),
            "user_id": candidates["user_id"],
            "direction": candidates["direction"],
            "floor": pa.nulls(len(candidates), pa.float64()),
            "copies": pa.nulls(len(candidates), duplicate_ids.type),
        }
    )

    # Order queries by k-d tree leaf for locality, so each batch searches only a few leaves of the target cell.
    distinct = cells.direction_matrix(users)[group_starts]
    leaf_order = np.concatenate(cells.CellIndex(distinct).boxes.members)
    for chunk in np.array_split(leaf_order, len(leaf_order) // cells.CELL_SIZE + 1):
        rows, targets = routes.visits(distinct[chunk], lower_bounds[chunk], source_cell)
        query_rows = chunk[rows]
        yield pa.record_batch(
            {
                "cell": targets,
                "visitor": np.ones(len(query_rows), dtype=bool),
                "user_id": users["user_id"].take(group_starts[query_rows]),
                "direction": users["direction"].take(group_starts[query_rows]),
                "floor": lower_bounds[query_rows],
                "copies": duplicate_ids.take(
                    pa.array(query_rows, mask=targets != source_cell)
                ),
            }
        )


def _similarity_sort_key(cosines: np.ndarray) -> np.ndarray:
    """Return a sort key from 0 to ``2 / TIE_STEP`` that orders by descending similarity, with equal keys for ties."""
    return round(1 / TIE_STEP) - np.rint(cosines / TIE_STEP).astype(np.int64)


class _Candidates(NamedTuple):
    """Candidate neighbours as parallel arrays. ``query`` is the query's row index within its batch."""

    query: np.ndarray = np.empty(0, np.intp)
    user_id: np.ndarray = np.empty(0, np.int64)
    cosine: np.ndarray = np.empty(0)


def _select_top_k(candidates: Sequence[_Candidates], keep: int) -> _Candidates:
    """Return the top ``keep`` candidates per query, sorted by query and rank."""
    query, user_id, cosine = map(np.concatenate, zip(_Candidates(), *candidates))
    sort_key = query * round(3 / TIE_STEP) + _similarity_sort_key(cosine)
    order = np.argsort(sort_key)

    # Sorting on two keys is several times slower, so only tied rows are re-sorted by user id.
    tied_with_next = np.flatnonzero(np.diff(sort_key[order]) == 0)
    tied = np.union1d(tied_with_next, tied_with_next + 1)
    order[tied] = order[tied][np.lexsort([user_id[order[tied]], sort_key[order[tied]]])]

    ranks = np.arange(len(order)) - np.searchsorted(query[order], query[order])
    top_rows = order[ranks < keep]
    return _Candidates(query[top_rows], user_id[top_rows], cosine[top_rows])


class _TopKSearch:
    """Indexes a batch of users and finds the top ``keep`` matches for any number of queries."""

    def __init__(self, living: pa.RecordBatch, keep: int):
        self.living, self.keep = living, keep
        self.user_ids = living["user_id"].to_numpy()
        self.residents = cells.CellIndex(cells.direction_matrix(living))
        self._id_ranges: list[_TopKSearch] = []

    def by_distance(
        self, queries: np.ndarray, lower_bounds: np.ndarray, rows: np.ndarray
    ) -> _Candidates:
        """Return the top k for the given query rows by comparing each with all indexed users within its radius."""
        candidates, num_buffered = [], 0
        for query_idx, candidate_idx, cosine in self.residents.matches(
            queries[rows],
            lower_bounds[rows],
            cells.similarity_to_radius(lower_bounds[rows]),
        ):
            candidates.append(
                _Candidates(rows[query_idx], self.user_ids[candidate_idx], cosine)
            )
            num_buffered += len(query_idx)
            if num_buffered > MAX_HELD_FINDS:
                candidates = [_select_top_k(candidates, self.keep)]
                num_buffered = 0
        return _select_top_k(candidates, self.keep)

    def lowest_ids_first(
        self, queries: np.ndarray, lower_bounds: np.ndarray, rows: np.ndarray
    ) -> Iterator[_Candidates]:
        """Yield candidates for queries with many near-duplicate vectors tied at maximum similarity.

        Each query searches ascending id ranges of exponentially growing size, stopping once it has ``keep`` such ties.
        """
        if not self._id_ranges:
            remaining = self.living.sort_by("user_id")
            range_size = 2 * self.keep
            while len(remaining):
                self._id_ranges.append(_TopKSearch(remaining[:range_size], self.keep))
                remaining = remaining[range_size:]
                range_size = 4 * range_size
        tie_counts = np.zeros(len(queries), np.int64)
        for search in self._id_ranges:
            top_k = search.by_distance(
                queries, lower_bounds, rows[tie_counts[rows] < self.keep]
            )
            tie_counts += np.bincount(
                top_k.query[_similarity_sort_key(top_k.cosine) == 0],
                minlength=len(queries),
            )
            yield top_k


def _search_cell(
    keep: int, living: pa.RecordBatch, visitors: cells.Batches
) -> cells.Batches:
    search = _TopKSearch(living, keep)
    for queries in visitors:
        vectors = cells.direction_matrix(queries)
        lower_bounds = queries["floor"].to_numpy()
        has_ties = _has_top_ties(lower_bounds)
        top_k = search.by_distance(vectors, lower_bounds, np.flatnonzero(~has_ties))
        if has_ties.any():
            top_k = _select_top_k(
                [
                    top_k,
                    *search.lowest_ids_first(
                        vectors, lower_bounds, np.flatnonzero(has_ties)
                    ),
                ],
                keep,
            )

        fields = {
            "place": _similarity_sort_key(top_k.cosine),
            "user_id": top_k.user_id,
            "similarity": top_k.cosine,
        }
        offsets = np.searchsorted(top_k.query, np.arange(len(queries) + 1))
        candidates = pa.ListArray.from_arrays(
            offsets, pa.record_batch(fields).to_struct_array()
        )
        results = pa.record_batch(
            {
                "query": queries["user_id"],
                "copies": queries["copies"],
                "finds": candidates,
            }
        )
        yield results.filter(np.diff(offsets) > 0)
