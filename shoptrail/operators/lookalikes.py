"""Lookalike audiences: connected components of the graph linking users with near-identical behaviour.

The number of user-to-user edges can be quadratic, so they are never materialized. Each cell first merges its
users into local components (``part``). Cross-cell probes then find which local components are connected, and only
that much smaller graph is shuffled and searched for connected components.

In dense regions, many cells lie within one search radius and would all probe each other. To avoid this, one
representative of each cell's largest (``main``) component is compared up front, and main components found to be
connected skip probing each other's cells.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shoptrail import defaults
from shoptrail.functions import named
from shoptrail.operators import cells
from shoptrail.operators.components import UnionFind, connected_components
from shoptrail.operators.skew import salted_join
from shoptrail.schemas import to_ddl
from shoptrail.sources.scratch import materialize
from shoptrail.sources.tables import create_local_table

_COMPONENT_SCHEMA = (
    "cell int, user_id bigint, part bigint, main boolean, direction array<double>"
)
_EDGE_SCHEMA = {"a": "bigint", "b": "bigint"}


def lookalike_groups(
    vectors: DataFrame,
    similarity: float = defaults.LOOKALIKE_SIMILARITY,
    cell_size: int = cells.CELL_SIZE,
) -> DataFrame:
    """Link users with cosine >= ``similarity`` and return each user's group id (its lowest user id) and group size."""
    if not 0 < similarity < 1:
        raise ValueError("The least similarity of a link must lie between 0 and 1")
    layout, users_with_cells = cells.plan_cells(vectors, cell_size)
    users = materialize(
        cells.map_cells(
            layout,
            users_with_cells,
            partial(_merge_in_cell, similarity),
            _COMPONENT_SCHEMA,
        )
    )
    representatives = users.where("direction IS NOT NULL")
    hubs, main_edges = _link_main_components(representatives, layout.cells, similarity)
    replicas = cells.replicate_to_nearby_cells(
        layout,
        representatives.drop("user_id"),
        similarity,
        partial(_should_probe, hubs),
    )
    edges = cells.map_visits(
        layout,
        replicas,
        partial(_find_cross_cell_edges, similarity),
        to_ddl(_EDGE_SCHEMA),
    ).union(main_edges)

    local_components = materialize(
        users.groupBy("part")
        .agg(*named(users="count(*)"))
        .join(
            connected_components(edges).withColumnRenamed("node", "part"),
            "part",
            "left",
        )
        .selectExpr("part", "users", "coalesce(component, part) AS component")
    )
    groups = local_components.groupBy("component").agg(
        *named(group_id="min(part)", group_size="sum(users)")
    )
    # Salt the join on component, which can be heavily skewed. Skew on part is bounded by the size of one cell.
    return users.join(
        salted_join(local_components, groups, "component"), "part"
    ).select("user_id", "group_id", "group_size")


def _union_similar(
    union_find: UnionFind,
    index: cells.CellIndex,
    indexed_nodes: np.ndarray,
    queries: np.ndarray,
    query_nodes: np.ndarray,
    similarity: float,
) -> None:
    """Union each query's node with the nodes of the indexed vectors that meet the similarity threshold."""
    for query_rows, indexed_rows in index.tiles(
        queries, cells.similarity_to_radius(np.full(len(queries), similarity))
    ):
        roots = union_find.roots(indexed_nodes[indexed_rows])
        if roots.min() == roots.max():
            # Skip queries already connected to the entire leaf. In dense regions, most are.
            query_rows = query_rows[
                union_find.roots(query_nodes[query_rows]) != roots[0]
            ]
        matches = np.flatnonzero(
            queries[query_rows] @ index.vectors[indexed_rows].T >= similarity
        )
        query_idx, candidate_idx = np.divmod(matches, len(indexed_rows))
        union_find.join(query_nodes[query_rows[query_idx]], roots[candidate_idx])


def _merge_in_cell(similarity: float, users: pa.RecordBatch) -> cells.Batches:
    """Label each local component with its lowest user id, keeping ``direction`` on one user per distinct vector."""
    users, group_starts = cells.group_duplicates(users)
    user_ids = users["user_id"].to_numpy()
    vectors = cells.direction_matrix(users)
    unique_ids, nodes = np.unique(user_ids, return_inverse=True)
    union_find = UnionFind(len(unique_ids))

    has_direction = vectors.any(axis=1)
    representative_rows = np.repeat(
        group_starts, np.diff(np.r_[group_starts, len(users)])
    )
    union_find.join(nodes[has_direction], nodes[representative_rows[has_direction]])
    is_representative = has_direction & (representative_rows == np.arange(len(users)))
    if is_representative.any():
        distinct = vectors[is_representative]
        _union_similar(
            union_find,
            cells.CellIndex(distinct),
            nodes[is_representative],
            distinct,
            nodes[is_representative],
            similarity,
        )

    roots = union_find.roots(nodes)
    yield pa.record_batch(
        {
            "cell": users["cell"],
            "user_id": user_ids,
            "part": unique_ids[roots],
            "main": roots == np.bincount(roots).argmax(),
            "direction": users["direction"].take(
                pa.array(representative_rows, mask=~is_representative)
            ),
        }
    )


def _link_main_components(
    representatives: DataFrame, num_cells: int, similarity: float
) -> tuple[np.ndarray, DataFrame]:
    """Compare one user per cell. Return per-cell labels, equal where main components are connected, and the edges."""
    hubs, edges = np.arange(num_cells), []
    if batches := list(
        filter(
            len, representatives.where("main AND user_id = part").toArrow().to_batches()
        )
    ):
        users = pa.concat_batches(batches)
        cell_ids = users["cell"].to_numpy()
        components = users["part"].to_numpy()
        vectors = cells.direction_matrix(users)
        union_find = UnionFind(len(users))
        nodes = np.arange(len(users))
        _union_similar(
            union_find, cells.CellIndex(vectors), nodes, vectors, nodes, similarity
        )
        roots = union_find.roots(nodes)
        hubs[cell_ids], edges = cell_ids[roots], zip(components, components[roots])
    return hubs, create_local_table(representatives.sparkSession, edges, _EDGE_SCHEMA)


def _should_probe(
    hubs: np.ndarray, users: pa.RecordBatch, visited: np.ndarray
) -> np.ndarray:
    """Return a probe mask. If two cells' main components are connected, only their other components probe, both ways."""
    is_connected = hubs[users["cell"].to_numpy()] == hubs[visited]
    return np.where(
        is_connected, np.logical_not(users["main"]), cells.one_way(users, visited)
    )


def _find_cross_cell_edges(
    similarity: float, living: pa.RecordBatch, visitors: cells.Batches
) -> cells.Batches:
    """Yield, per query batch, the edges of a spanning forest over the components connected by probing one cell."""
    index = cells.CellIndex(cells.direction_matrix(living))
    indexed_components, indexed_nodes = np.unique(
        living["part"].to_numpy(), return_inverse=True
    )
    for batch in visitors:
        query_components, query_nodes = np.unique(
            batch["part"].to_numpy(), return_inverse=True
        )
        components = np.r_[indexed_components, query_components]
        union_find = UnionFind(len(components))
        _union_similar(
            union_find,
            index,
            indexed_nodes,
            cells.direction_matrix(batch),
            query_nodes + len(indexed_components),
            similarity,
        )
        roots = components[union_find.roots(np.arange(len(components)))]
        yield pa.record_batch(
            {"a": components[components != roots], "b": roots[components != roots]}
        )
