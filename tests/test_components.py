"""Tests for connected components and the salted join for skewed keys."""

from collections import defaultdict
from itertools import pairwise

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import spark_partition_id

from shoptrail.operators.components import UnionFind, connected_components
from shoptrail.operators.skew import salted_join
from shoptrail.sources.tables import create_local_table
from tests import brute_force
from tests.support import assert_same_rows, rows


def to_component_sets(node_labels) -> set[frozenset[int]]:
    nodes_by_label = defaultdict(set)
    for node, label in node_labels:
        nodes_by_label[label].add(node)
    return set(map(frozenset, nodes_by_label.values()))


@given(st.lists(st.tuples(st.integers(0, 29), st.integers(0, 29))))
def test_union_find_matches_brute_force_components(edges):
    union_find = UnionFind(30)
    for batch in np.array_split(np.array(edges, dtype=int).reshape(-1, 2), 3):
        union_find.join(*batch.T)
    assert to_component_sets(
        enumerate(union_find.roots(np.arange(30)))
    ) == brute_force.components(range(30), edges)


@pytest.mark.parametrize("few_tasks", [False, True])
def test_connected_components_on_chain_star_and_random_edges(
    spark, settings, few_tasks
):
    settings("spark.sql.adaptive.coalescePartitions.enabled", few_tasks)
    random_edges = np.random.default_rng(0).integers(1000, 1200, size=(120, 2)).tolist()
    star_edges = [(-1, leaf) for leaf in range(500, 650)]
    edges = [
        *pairwise(range(200)),
        *star_edges,
        *((a, b) for a, b in random_edges if a != b),
    ]
    edges_df = create_local_table(
        spark, [*edges, (1, 0), (7, 7)], {"a": "bigint", "b": "bigint"}
    )
    actual = rows(connected_components(edges_df))
    nodes = {node for edge in edges for node in edge}
    assert len(actual) == len(nodes)
    assert to_component_sets(actual) == brute_force.components(nodes, edges)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_plain_join_and_balances_partitions(spark, settings, how):
    settings("spark.sql.adaptive.enabled", False)
    settings("spark.sql.autoBroadcastJoinThreshold", -1)
    skewed_df = spark.range(3000).selectExpr(
        "CASE WHEN id < 2000 THEN 0 WHEN id < 2900 THEN id END AS key", "id"
    )
    lookup_df = spark.range(5000).selectExpr("id DIV 2 AS key", "id AS found")
    joined_df = salted_join(skewed_df, lookup_df, "key", how, rows_per_lane=50)
    assert_same_rows(joined_df, skewed_df.join(lookup_df, "key", how))
    partition_sizes = [
        size
        for _, size in rows(
            joined_df.select(spark_partition_id().alias("task")).groupBy("task").count()
        )
    ]
    assert max(partition_sizes) < sum(partition_sizes) / 3
