"""Tests that approximate analyses stay within their error bounds."""

from collections import Counter, defaultdict

import numpy as np

from shoptrail.operators import sketches
from shoptrail.operators.shaping import unpivot_features
from shoptrail.queries import estimates, inputs
from shoptrail.schemas import FEATURES
from tests.support import rows


def group_values(df) -> dict[tuple, np.ndarray]:
    groups = defaultdict(list)
    for *key, value in rows(df.where("value IS NOT NULL")):
        groups[tuple(key)].append(value)
    return {key: np.array(values) for key, values in groups.items()}


def assert_approx_quantile(values, estimate, quantile, rank_error):
    assert (values < estimate).sum() <= (quantile + rank_error) * len(values) + 1
    assert (values > estimate).sum() <= (1 - quantile + rank_error) * len(values) + 1


def test_approx_distinct_counts_are_within_tolerance(spark, data_dir):
    events_df = inputs.events(spark, data_dir)
    ids_by_group = defaultdict(list)
    for file_idx, category, *ids in rows(
        events_df, "file_idx", "category_top", "user_id", "product_id"
    ):
        for key in [("total", "all"), ("file", str(file_idx)), ("category", category)]:
            ids_by_group[key].append(ids)
    actual = rows(estimates.approx_distinct_counts(spark, data_dir))
    assert [row[:3] for row in actual] == sorted(
        (*key, len(ids)) for key, ids in ids_by_group.items()
    )
    for row in actual:
        for estimate, ids in zip(row[3:], zip(*ids_by_group[row[:2]])):
            exact = len(set(ids) - {None})
            assert abs(estimate - exact) <= 0.03 * exact


def test_per_file_sketch_size_is_bounded(spark):
    columns = [
        "0 AS file_idx",
        "'a' AS category_top",
        "id AS user_id",
        "id AS product_id",
    ]
    sketches_df = sketches.id_sketches(spark.range(500_000).selectExpr(*columns))
    assert all(len(sketch) < 20_000 for (sketch,) in rows(sketches_df, "users"))
    assert all(
        abs(estimate / 500_000 - 1) < 0.03
        for (estimate,) in rows(
            sketches.estimate_distinct_counts(sketches_df), "approx_users"
        )
    )


def test_approx_medians_are_within_rank_error(spark, data_dir):
    profiles_df = inputs.profiles(spark, data_dir)
    groups = group_values(unpivot_features(profiles_df, FEATURES))
    user_count = profiles_df.count()
    actual = rows(estimates.approx_feature_medians(spark, data_dir))
    assert [row[:3] for row in actual] == [
        (*key, len(values), user_count - len(values)) for key, values in groups.items()
    ]
    for feature, _, _, median in actual:
        assert_approx_quantile(groups[(feature,)], median, 0.5, 0.001)


def test_approx_quartiles_are_within_rank_error(spark, data_dir):
    groups = group_values(
        unpivot_features(inputs.members(spark, data_dir), FEATURES, ["segment"])
    )
    actual = rows(estimates.approx_segment_box_stats(spark, data_dir))
    assert [row[:2] for row in actual] == list(groups)
    for segment, feature, count, *box_stats in actual:
        values = groups[segment, feature]
        assert (count, box_stats[0], box_stats[-1]) == (
            len(values),
            values.min(),
            values.max(),
        )
        assert box_stats == sorted(box_stats)
        for quantile, estimate in zip([0.25, 0.5, 0.75], box_stats[1:]):
            assert_approx_quantile(values, estimate, quantile, 0.005)


def test_frequent_products_match_exact_counts(spark, data_dir):
    counts = Counter(
        product
        for (product,) in rows(
            inputs.events(spark, data_dir).select("product_id").dropna()
        )
    )
    total = counts.total()
    expected = sorted(
        (product, count, total)
        for product, count in counts.items()
        if count * 500 >= total
    )
    assert rows(estimates.approx_frequent_products(spark, data_dir)) == expected


def test_frequent_products_support_threshold_is_inclusive(spark):
    events_df = spark.range(100_000).selectExpr(
        "CASE WHEN id < 200 THEN 0 WHEN id < 399 THEN 1 ELSE id END AS product_id"
    )
    assert rows(sketches.frequent_products(events_df)) == [(0, 200, 100_000)]
