"""Compare similarity searches with brute force, using small cells so that most matches cross cell boundaries."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from shoptrail.operators import (
    cells,
    lookalikes,
    neighbours,
    recommendations,
    related,
    similarity,
)
from shoptrail.operators.kdtree import KdTree
from shoptrail.queries import inputs
from shoptrail.queries import similarity as queries
from shoptrail.sources.tables import create_local_table
from tests import brute_force
from tests.support import rows, vectors

SMALL_CELL_SIZE = 40


def generate_populations() -> dict[str, np.ndarray]:
    rng = np.random.default_rng(3)
    scattered = rng.normal(size=(300, 8))
    angles = np.linspace(0, 5, 250)
    arrays_by_name = {
        "scattered": [scattered],
        "a third equal": [scattered, np.tile(scattered[0], (150, 1))],
        "almost equal": [
            scattered[:100],
            scattered[0] + 1e-7 * scattered[:120],
            scattered[1] + 0.03 * scattered,
        ],
        "partly tied": [scattered[0] + 3e-5 * scattered, scattered[:20]],
        "same direction": [scattered[:60] * scale for scale in (1, 2, 3)],
        "many zeros": [scattered[:15], np.zeros((100, 8)), 1e-12 * scattered[:5]],
        "one long chain": [
            np.pad(np.c_[np.cos(angles), np.sin(angles)], [(0, 0), (0, 6)])
        ],
        "fewer than asked for": [scattered[:4]],
        "alone": [scattered[:1]],
    }
    return {
        name: rng.permutation(np.vstack(arrays))
        for name, arrays in arrays_by_name.items()
    }


POPULATIONS = generate_populations()

parametrize_populations = pytest.mark.parametrize(
    "points", POPULATIONS.values(), ids=list(POPULATIONS)
)


@parametrize_populations
def test_nearest_neighbours_are_exact(spark, points, monkeypatch):
    monkeypatch.setattr(neighbours, "MAX_HELD_FINDS", 1000)
    actual = rows(
        neighbours.nearest_neighbours(vectors(spark, points), cell_size=SMALL_CELL_SIZE)
    )
    expected = [
        (user, rank, *neighbour)
        for user, top_k in enumerate(brute_force.neighbours(points, 10))
        for rank, neighbour in enumerate(top_k, 1)
    ]
    np.testing.assert_allclose(actual, expected, atol=1e-12, rtol=0)


@pytest.mark.parametrize("name", ["almost equal", "partly tied"])
def test_ties_within_one_cell_are_broken_by_lowest_id(spark, name):
    points = POPULATIONS[name]
    actual = rows(neighbours.nearest_neighbours(vectors(spark, points)))
    assert [row[2] for row in actual] == [
        user for top_k in brute_force.neighbours(points, 10) for user, _ in top_k
    ]


def test_neighbours_are_exact_when_k_exceeds_cell_size(spark):
    points = POPULATIONS["scattered"][:60]
    actual = rows(
        neighbours.nearest_neighbours(vectors(spark, points), 25, cell_size=5)
    )
    assert [row[2] for row in actual] == [
        user for top_k in brute_force.neighbours(points, 25) for user, _ in top_k
    ]


@parametrize_populations
def test_similar_pairs_are_complete_and_unique(spark, points):
    cosines = brute_force.cosine_similarities(points)
    expected = [
        (a, b, cosines[a, b]) for a, b in np.argwhere(np.triu(cosines >= 0.9, 1))
    ]
    actual = rows(
        similarity.similar_pairs(vectors(spark, points), 0.9, SMALL_CELL_SIZE)
    )
    np.testing.assert_allclose(actual, expected, atol=1e-12, rtol=0)


@pytest.mark.parametrize("cell_size", [300, cells.CELL_SIZE])
def test_pairs_of_duplicate_vectors_are_emitted_in_compressible_runs(spark, cell_size):
    rng = np.random.default_rng(5)
    points = rng.permutation(
        np.repeat(np.eye(8)[0] + 1e-3 * rng.normal(size=(20, 8)), 30, axis=0)
    )
    actual = np.array(
        similarity.similar_pairs(vectors(spark, points), cell_size=cell_size).collect()
    )
    left_ids, right_ids = np.triu_indices(len(points), 1)
    expected = np.c_[
        left_ids,
        right_ids,
        brute_force.cosine_similarities(points)[left_ids, right_ids],
    ]
    np.testing.assert_allclose(
        actual[np.lexsort([actual[:, 1], actual[:, 0]])], expected, atol=1e-12, rtol=0
    )
    value_changed = np.diff(actual, axis=0) != 0
    assert (
        value_changed[:, 2].mean() < 0.15
        and value_changed[:, :2].all(axis=1).mean() < 0.05
    )


def test_duplicate_user_ids_do_not_produce_self_pairs(spark):
    pairs_df = similarity.similar_pairs(vectors(spark, [[1.0]] * 3, [7, 7, 9]))
    assert rows(pairs_df) == [(7, 9, 1.0)] * 2


@parametrize_populations
def test_lookalike_groups_match_connected_components_across_cells(spark, points):
    groups = brute_force.components(
        range(len(points)),
        np.argwhere(brute_force.cosine_similarities(points) >= 0.999),
    )
    expected = sorted(
        (user, min(group), len(group)) for group in groups for user in group
    )
    assert (
        rows(
            lookalikes.lookalike_groups(
                vectors(spark, points), cell_size=SMALL_CELL_SIZE
            )
        )
        == expected
    )


@pytest.mark.parametrize("seed", range(3))
def test_border_points_of_dense_cluster_are_grouped_exactly(spark, seed):
    rng = np.random.default_rng(seed)
    points = np.eye(4)[0] + rng.normal(size=(900, 4)) * rng.choice(
        [0.01, 0.12, 0.25], (900, 1)
    )
    groups = brute_force.components(
        range(len(points)),
        np.argwhere(brute_force.cosine_similarities(points) >= 0.999),
    )
    expected = sorted(
        (user, min(group), len(group)) for group in groups for user in group
    )
    assert (
        rows(
            lookalikes.lookalike_groups(
                vectors(spark, points), cell_size=SMALL_CELL_SIZE
            )
        )
        == expected
    )


@pytest.fixture
def visitors(monkeypatch):
    """Record the number of probe rows (flagged `visitor`) in each search that a test runs."""
    probe_counts = []
    original_map_visits = cells.map_visits

    def record_probe_count(layout, cell_rows_df, *args):
        probe_counts.append(cell_rows_df.where("visitor").count())
        return original_map_visits(layout, cell_rows_df, *args)

    monkeypatch.setattr(cells, "map_visits", record_probe_count)
    return probe_counts


def test_probes_per_user_stay_bounded_as_near_duplicates_increase(spark, visitors):
    for num_users in (3_000, 12_000):
        points = 1 + 1e-7 * np.random.default_rng(0).normal(size=(num_users, 8))
        neighbours.neighbour_lists(vectors(spark, points), cell_size=250)
        assert visitors.pop() <= 12 * num_users


def test_search_respects_probe_limit_and_keeps_high_recall_across_many_cells(
    spark, generated, visitors
):
    points = brute_force.to_user_matrix(inputs.vectors(spark, generated))
    approx_df = neighbours.nearest_neighbours(
        vectors(spark, points), probes=neighbours.APPROXIMATE_PROBES, cell_size=25
    )
    exact = brute_force.neighbours(points, 10)
    assert visitors[0] <= (neighbours.APPROXIMATE_PROBES + 1) * len(points)
    assert sum(
        cosine >= exact[user][-1][1] - 1e-9 for user, _, _, cosine in rows(approx_df)
    ) >= 0.9 * 10 * len(points)


def test_oversized_regions_are_split_into_multiple_cells(spark, monkeypatch):
    monkeypatch.setattr(cells, "TREE_LEAVES", 4)
    points = POPULATIONS["almost equal"]
    _, users_df = cells.plan_cells(vectors(spark, points), SMALL_CELL_SIZE)
    assert max(Counter(rows(users_df, "cell")).values()) < 1.5 * SMALL_CELL_SIZE
    actual = rows(
        neighbours.nearest_neighbours(vectors(spark, points), cell_size=SMALL_CELL_SIZE)
    )
    assert [row[2] for row in actual] == [
        user for top_k in brute_force.neighbours(points, 10) for user, _ in top_k
    ]


def test_single_dense_cluster_is_grouped_without_probes(spark, visitors):
    points = 1 + 0.001 * np.random.default_rng(0).normal(size=(1000, 8))
    assert set(
        rows(
            lookalikes.lookalike_groups(vectors(spark, points), cell_size=100),
            "group_size",
        )
    ) == {(1000,)}
    assert visitors == [0]


def test_approximate_neighbours_have_high_recall(spark, data_dir):
    vectors_df = inputs.vectors(spark, data_dir)
    user_index = {
        user: index for index, (user,) in enumerate(rows(vectors_df, "user_id"))
    }
    points = brute_force.to_user_matrix(vectors_df)
    cosines = brute_force.cosine_similarities(points)
    exact = brute_force.neighbours(points, 10)

    actual = rows(queries.approx_similar_users(spark, data_dir))
    assert [row[:2] for row in actual] == [
        (user, rank) for user in user_index for rank in range(1, 11)
    ]
    assert len(
        {(user, neighbour) for user, _, neighbour, _ in actual if user != neighbour}
    ) == len(actual)
    assert all(
        abs(cosines[user_index[user], user_index[neighbour]] - cosine) < 1e-12
        for user, _, neighbour, cosine in actual
    )
    assert (
        np.mean(
            [
                cosine >= exact[user_index[user]][-1][1] - 1e-9
                for user, _, _, cosine in actual
            ]
        )
        >= 0.95
    )


def test_duplicate_vectors_are_distributed_evenly_across_cells(spark):
    points = np.vstack(
        [np.random.default_rng(0).normal(size=(4000, 8)), np.ones((2000, 8))]
    )
    _, users_df = cells.plan_cells(vectors(spark, points), cell_size=300)
    cell_sizes = Counter(rows(users_df, "cell"))
    assert len(cell_sizes) == 20
    assert max(cell_sizes.values()) < 2 * 300


def test_similarity_matrix_is_complete_across_tiles(spark):
    points = np.vstack([POPULATIONS["scattered"], np.zeros((1, 8))])
    sample_df = vectors(spark, points).selectExpr("*", "int(user_id + 1) AS sample_no")
    actual = (
        similarity.similarity_matrix(sample_df, 600)
        .orderBy("row_no", "col_no")
        .toArrow()
    )
    np.testing.assert_allclose(
        actual["similarity"],
        brute_force.cosine_similarities(points).ravel(),
        atol=1e-12,
    )


def test_recommendations_exclude_purchased_products_regardless_of_history_size(spark):
    purchases = (
        [(0, product) for product in range(50)]
        + [(20, product) for product in range(47)]
        + [(1, 30), (1, 30)]
    )
    purchases_df = create_local_table(
        spark, [*purchases, (2, None)], {"user_id": "bigint", "product_id": "bigint"}
    )
    neighbours_df = neighbours.neighbour_lists(vectors(spark, [[1]] * 30))
    actual = rows(
        recommendations.recommend(neighbours_df, purchases_df, heavy_buyer=48)
    )

    def get_recommended_products(target_user):
        return [product for user, _, product, _, _ in actual if user == target_user]

    assert get_recommended_products(0) == []
    assert get_recommended_products(1) == [0, 1, 2, 3, 4]
    assert get_recommended_products(20) == [47, 48, 49]
    assert get_recommended_products(21) == [30, 0, 1, 2, 3]
    assert (21, 1, 30, 2.0, 2) in actual


def test_recommendations_with_multiple_heavy_buyers_match_brute_force(spark):
    rng = np.random.default_rng(0)
    points = POPULATIONS["same direction"]
    history_sizes = rng.choice([0, 1, 3, 40], len(points))
    items_by_user = [
        set(rng.choice(60, size, replace=False).tolist()) for size in history_sizes
    ]
    expected = []
    for user, top_k in enumerate(brute_force.neighbours(points, 10)):
        cosines_by_item = defaultdict(list)
        for neighbour, cosine in top_k:
            for item in (
                items_by_user[neighbour] - items_by_user[user] if cosine > 0 else ()
            ):
                cosines_by_item[item].append(cosine)
        top_items = sorted(
            cosines_by_item.items(),
            key=lambda entry: (-round(sum(entry[1]), 6), entry[0]),
        )[:5]
        expected += [
            (user, rank, item, sum(cosines), len(cosines))
            for rank, (item, cosines) in enumerate(top_items, 1)
        ]
    purchases = [
        (user, item) for user, items in enumerate(items_by_user) for item in items
    ]
    purchases_df = create_local_table(
        spark, purchases, {"user_id": "bigint", "product_id": "bigint"}
    )
    actual_df = recommendations.recommend(
        neighbours.neighbour_lists(vectors(spark, points)), purchases_df, heavy_buyer=3
    )
    np.testing.assert_allclose(rows(actual_df), expected, atol=1e-9)


def test_heavy_buyer_candidate_fan_out_is_bounded(spark):
    neighbours_df = spark.range(500).selectExpr(
        "id AS audience",
        "bigint(NULL) AS owner",
        "5 AS depth",
        "-1L AS user_id",
        "1D AS similarity",
        "true AS heavy",
    )
    purchases_df = spark.range(1000).selectExpr("-1L AS user_id", "id AS product_id")
    assert (
        recommendations.find_candidate_supporters(
            neighbours_df, purchases_df, max_depth=69
        ).count()
        == 500 * 5
    )


def test_backtest_counts_hits_at_k(spark):
    schema = {"user_id": "bigint", "product_id": "bigint"}
    history_df = create_local_table(
        spark, [(0, 1), (1, 1), (1, 7), (8, 1), (8, 2), (9, 2)], schema
    )
    holdout_df = create_local_table(spark, [(0, 7), (1, 7), (2, 1), (9, 1)], schema)
    neighbours_df = neighbours.neighbour_lists(vectors(spark, [[1], [2], [-1]]))
    assert rows(
        recommendations.backtest(neighbours_df, history_df, holdout_df, count=2)
    ) == [
        ("neighbours", 1, 2, 1, 1, 1, 0.5),
        ("neighbours", 2, 2, 1, 1, 1, 0.5),
        ("popular", 1, 2, 2, 1, 1, 0.5),
        ("popular", 2, 2, 4, 2, 2, 1.0),
    ]


def test_related_products_match_brute_force_with_long_sessions(spark):
    rng = np.random.default_rng(0)
    session_items = rng.random((30, 50)) < rng.choice(
        [0.04, 0.5], (30, 1), p=[0.85, 0.15]
    )
    events = [
        (session % 7, f"s{session // 7}", item)
        for session, item in np.argwhere(session_items).tolist()
    ] * 2
    events_df = create_local_table(
        spark,
        events,
        {"user_id": "bigint", "user_session": "string", "product_id": "bigint"},
    )
    cooccurrence = session_items.T.astype(int) @ session_items
    expected = []
    for item, row in enumerate(cooccurrence):
        cosines = {
            other: row[other] / (row[item] * cooccurrence[other, other]) ** 0.5
            for other in np.flatnonzero(row)
        }
        ranked = sorted(
            (-round(cosine, 9), other)
            for other, cosine in cosines.items()
            if other != item
        )
        expected += [
            (item, rank, other, row[other], cosines[other])
            for rank, (_, other) in enumerate(ranked[:3], 1)
        ]
    np.testing.assert_allclose(
        rows(related.related_products(events_df, count=3, long_visit=5)), expected
    )


@pytest.mark.parametrize("leaves", [1, 2, 7, 64])
@pytest.mark.parametrize("tight", [True, False])
def test_kd_tree_radius_search_returns_leaf_of_every_point_in_range(leaves, tight):
    rng = np.random.default_rng(leaves)
    points = rng.normal(size=(448, 3))
    query_points = rng.normal(size=(50, 3))
    radii = rng.random(50)
    tree = KdTree(points, leaves, tight=tight)
    leaf_ids = tree.locate(points)
    assert np.bincount(leaf_ids).tolist() == [448 // leaves] * leaves
    query_leaf_pairs = {
        (query, leaf)
        for leaf, query_ids in tree.reach(query_points, radii)
        for query in query_ids
    }
    in_range = np.argwhere(
        brute_force.squared_distances(query_points, points) <= radii[:, None] ** 2
    )
    assert {(query, leaf_ids[point]) for query, point in in_range} <= query_leaf_pairs
    assert leaves < 64 or len(query_leaf_pairs) < 50 * leaves / 4
