"""Check segment statistics and distributions against hand-calculated results."""

from shoptrail.operators import distributions, segments
from shoptrail.schemas import LABEL_SCHEMA
from shoptrail.sources.tables import create_local_table
from tests.support import profiles, rows, vectors


def label_users(users_df, segment_ids):
    return segments.label(
        users_df,
        create_local_table(users_df.sparkSession, enumerate(segment_ids), LABEL_SCHEMA),
    )


def test_segment_sizes_ignore_invalid_unmatched_and_duplicate_labels(spark):
    labels_df = create_local_table(
        spark,
        [(0, 1), (0, 1), (1, None), (2, 5), (3, -1), (4, 0), (99, 2)],
        LABEL_SCHEMA,
    )
    members_df = segments.label(profiles(spark, frequency=range(6)), labels_df)
    assert rows(segments.segment_sizes(members_df)) == [
        (0, 1, 0.5),
        (1, 1, 0.5),
        (2, 0, 0),
        (3, 0, 0),
        (4, 0, 0),
    ]


def test_stats_use_population_stddev_and_include_empty_segments(spark):
    stats_df = segments.segment_stats(
        label_users(vectors(spark, [[1], [3], [5]]), [0, 0, 1]), 3
    )
    actual = rows(stats_df.where("feature = 'frequency'").drop("feature"))
    assert actual == [(0, 2, 2, 1, 1, 3), (1, 1, 5, 0, 5, 5), (2, 0, 0, 0, 0, 0)]


def test_summary_uses_sample_stddev_and_decimal_half_even_rounding(spark):
    summary_df = segments.segment_summary(
        label_users(profiles(spark, avg_price=[1, 3, 0.1765, None]), [0, 0, 1, 2])
    )
    assert rows(summary_df.where("feature = 'avg_price'").drop("feature")) == [
        (0, 2, 2, 1.414, 1, 3),
        (1, 1, 0.176, None, 0.176, 0.176),
        (2, 0, None, None, None, None),
    ]


def test_quartiles_use_linear_interpolation(spark):
    members_df = label_users(profiles(spark, total_spend=[1, 2, 3, 10]), [0] * 4)
    assert rows(distributions.box_stats(members_df)) == [
        (0, "total_spend", 4, 1, 1.75, 2.5, 4.75, 10)
    ]


def test_histogram_bins_are_left_closed_and_last_bin_includes_max(spark):
    members_df = label_users(
        profiles(spark, total_spend=[(7 + step) / 10 for step in range(41)]), [0] * 41
    )
    assert rows(distributions.histogram(members_df), "bin_no", "users") == [
        *zip(range(1, 40), [1] * 39),
        (40, 2),
    ]


def test_drilldown_bins_per_segment_and_puts_constant_values_in_first_bin(spark):
    members_df = label_users(profiles(spark, total_spend=[5, 5, 0, 80]), [0, 0, 1, 1])
    assert rows(distributions.drilldown(members_df)) == [
        (0, 1, 5, 5, 2, 1),
        (1, 1, 0, 2, 1, 0.5),
        (1, 40, 78, 80, 1, 0.5),
    ]


def test_silhouette_is_zero_for_identical_vectors_or_single_segment(spark):
    identical_df = label_users(vectors(spark, [[0.1]] * 6), [0, 0, 0, 1, 1, 2])
    assert rows(segments.segment_silhouette(identical_df)) == [
        (0, 3, 0, 0),
        (1, 2, 0, 0),
        (2, 1, 0, 0),
    ]
    single_segment_df = label_users(vectors(spark, [[1], [2]]), [3, 3])
    assert rows(segments.segment_silhouette(single_segment_df)) == [(3, 2, 0, 0)]
