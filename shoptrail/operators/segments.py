"""Segment analysis: membership, feature statistics and cluster separation metrics.

``members`` are profiles or vectors with a ``segment`` column, as returned by :func:`label`.
"""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

from shoptrail import defaults
from shoptrail.functions import named
from shoptrail.functions.labels import segment_name
from shoptrail.functions.numbers import (
    exact_mean,
    exact_sum,
    double_literal,
    safe_divide,
)
from shoptrail.functions.times import month_number, period
from shoptrail.functions.vectors import dot, point, squared_distance
from shoptrail.operators.profiles import nullify_non_finite
from shoptrail.operators.scaling import normalize_for_cosine
from shoptrail.operators.shaping import unpivot_features, fill_missing_groups
from shoptrail.schemas import (
    FEATURES,
    PROFILE_SCHEMA,
    UNIT_VECTOR_COLUMNS,
    Z_SCORE_COLUMNS,
)
from shoptrail.sources.scratch import materialize
from shoptrail.sources.tables import create_local_table

NO_SEGMENT = -1


def _fill_missing_segments(metrics_df: DataFrame, num_segments: int) -> DataFrame:
    segment_ids = create_local_table(
        metrics_df.sparkSession, zip(range(num_segments)), {"segment": "int"}
    )
    return fill_missing_groups(metrics_df, segment_ids)


def filter_valid_labels(
    labels: DataFrame, num_segments: int = defaults.NUM_SEGMENTS
) -> DataFrame:
    """Return distinct ``(user_id, segment)`` rows, dropping null and out-of-range labels."""
    return (
        labels.where(f"segment >= 0 AND segment < {num_segments}")
        .select("user_id", "segment")
        .distinct()
    )


def label(
    users: DataFrame, labels: DataFrame, num_segments: int = defaults.NUM_SEGMENTS
) -> DataFrame:
    """Add ``segment`` by joining on ``user_id``, dropping users without a valid label. Row order is irrelevant."""
    return users.join(filter_valid_labels(labels, num_segments), "user_id")


def filter_by_segment(members: DataFrame, segment: int | None) -> DataFrame:
    """Filter to one segment, or return all rows if ``segment`` is None."""
    return members if segment is None else members.where(col("segment") == segment)


def audiences(members: DataFrame) -> DataFrame:
    """Return full profiles with their segment id and name, replacing NaN and infinite values with null."""
    _, *features = PROFILE_SCHEMA
    return nullify_non_finite(members).selectExpr(
        "user_id", "segment", f"{segment_name()} AS segment_name", *features
    )


def segment_sizes(
    members: DataFrame, num_segments: int = defaults.NUM_SEGMENTS
) -> DataFrame:
    """Return the count and share of users in each segment."""
    sizes = _fill_missing_segments(
        members.groupBy("segment").agg(*named(users="count(*)")), num_segments
    )
    return sizes.select("*", *named(share=safe_divide("users", "sum(users) OVER ()")))


def segment_stats(
    members: DataFrame, num_segments: int = defaults.NUM_SEGMENTS
) -> DataFrame:
    """Compute the mean, population stddev, min and max of each z-score per segment. Empty segments get zeros."""
    agg_exprs = named(
        users="count(*)",
        mean_value="avg(value)",
        std_value="stddev_pop(value)",
        min_value="min(value)",
        max_value="max(value)",
    )
    stats = (
        unpivot_features(members, FEATURES, ["segment"], prefix="z_")
        .groupBy("segment", "feature")
        .agg(*agg_exprs)
    )
    key_schema = {"segment": "int", "feature": "string"}
    return fill_missing_groups(
        stats,
        create_local_table(
            members.sparkSession, product(range(num_segments), FEATURES), key_schema
        ),
    )


def segment_radar(
    members: DataFrame, num_segments: int = defaults.NUM_SEGMENTS
) -> DataFrame:
    """Compute the mean z-score vector of each segment. Empty segments get zeros."""
    means = members.groupBy("segment").agg(
        *named(**{score: f"avg({score})" for score in Z_SCORE_COLUMNS})
    )
    return _fill_missing_segments(means, num_segments).selectExpr(
        "segment", f"{segment_name()} AS segment_name", *Z_SCORE_COLUMNS
    )


def segment_summary(
    members: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Compute the count, mean, sample stddev, min and max of each raw feature per segment, to three decimals."""
    agg_exprs = named(
        value_count="count(value)",
        mean_value=f"bround({exact_mean('value')}, 3)",
        # The inner bround removes floating-point error so that exact ties round half to even.
        std_value="bround(bround(stddev_samp(value), 11), 3)",
        min_value="bround(min(value), 3)",
        max_value="bround(max(value), 3)",
    )
    return (
        unpivot_features(members, features, ["segment"])
        .groupBy("segment", "feature")
        .agg(*agg_exprs)
    )


def segment_similarity(
    members: DataFrame, num_segments: int = defaults.NUM_SEGMENTS
) -> DataFrame:
    """Compute the mean cosine similarity between distinct users for each ordered pair of segments.

    The sum of pairwise similarities between two groups equals the dot product of their summed unit vectors,
    so a single aggregation avoids a cross join of users.
    """
    agg_exprs = named(
        users="count(*)",
        self_cosines=f"sum({dot(UNIT_VECTOR_COLUMNS, UNIT_VECTOR_COLUMNS)})",
        **{unit: f"sum({unit})" for unit in UNIT_VECTOR_COLUMNS},
    )
    totals = _fill_missing_segments(
        normalize_for_cosine(members, ["segment"]).groupBy("segment").agg(*agg_exprs),
        num_segments,
    )
    totals = materialize(totals)
    left = totals.selectExpr(
        "struct(*) AS a", f"explode(sequence(0, {num_segments - 1})) AS segment"
    )
    right = totals.selectExpr("struct(*) AS b", "segment")
    pair_count = "a.users * (b.users - int(a.segment = b.segment))"
    cosine_sum = dot(
        [f"a.{unit}" for unit in UNIT_VECTOR_COLUMNS],
        [f"b.{unit}" for unit in UNIT_VECTOR_COLUMNS],
    )
    mean = safe_divide(
        f"{cosine_sum} - IF(a.segment = b.segment, a.self_cosines, 0)", pair_count
    )
    return left.join(broadcast(right), "segment").select(
        *named(
            segment_a="a.segment",
            segment_b="b.segment",
            pairs=pair_count,
            mean_similarity=mean,
        )
    )


def segment_silhouette(members: DataFrame) -> DataFrame:
    """Compute each segment's mean silhouette score (squared Euclidean) and its count of negative scores.

    The mean squared distance from a vector to a segment's members equals its squared distance to their centroid
    plus their variance, so two aggregations avoid a cross join of users.
    """
    members = materialize(members.selectExpr("segment", *Z_SCORE_COLUMNS))
    # Clamp to [min, max] so that the mean of identical values has no floating-point error.
    means = ", ".join(
        f"greatest(min({score}), least(max({score}), avg({score})))"
        for score in Z_SCORE_COLUMNS
    )
    variance = " + ".join(f"var_pop({score})" for score in Z_SCORE_COLUMNS)
    moments = named(users="count(*)", mean=f"array({means})", variance=variance)
    segment_moments = members.groupBy("segment").agg(*moments).collect()

    distances = {}
    intra_cluster = []
    inter_cluster = []
    for stats in segment_moments:
        distance_col = f"to_{stats.segment}"
        distances[distance_col] = (
            f"{squared_distance(Z_SCORE_COLUMNS, point(stats.mean))} + {double_literal(stats.variance)}"
        )
        mean_excluding_self = (
            f"try_divide({distance_col} * {stats.users}, {stats.users - 1})"
        )
        intra_cluster.append(
            f"IF(segment = {stats.segment}, {mean_excluding_self}, NULL)"
        )
        inter_cluster.append(f"IF(segment = {stats.segment}, NULL, {distance_col})")

    def least_expr(exprs: list[str]) -> str:
        return f"array_min(array({', '.join([*exprs, 'double(NULL)'])}))"

    return (
        members.select("segment", *named(**distances))
        .select(
            "segment",
            *named(inside=least_expr(intra_cluster), outside=least_expr(inter_cluster)),
        )
        .select(
            "segment",
            *named(
                silhouette=safe_divide("outside - inside", "greatest(inside, outside)")
            ),
        )
        .groupBy("segment")
        .agg(
            *named(
                users="count(*)",
                mean_silhouette="avg(silhouette)",
                misfits="count_if(silhouette < 0)",
            )
        )
    )


def segment_sales(
    events: DataFrame, labels: DataFrame, num_segments: int = defaults.NUM_SEGMENTS
) -> DataFrame:
    """Aggregate event counts and revenue by segment and month. Users without a valid label go to ``NO_SEGMENT``.

    Events are pre-aggregated by user and month to avoid join skew from very active accounts.
    """
    return (
        events.groupBy("user_id", *named(month_no=month_number()))
        .agg(*named(events="count(*)", revenue=exact_sum("price")))
        .join(filter_valid_labels(labels, num_segments), "user_id", "left")
        .fillna(NO_SEGMENT, ["segment"])
        .groupBy("segment", "month_no")
        .agg(*named(events="sum(events)", revenue=exact_sum("revenue")))
        .selectExpr("segment", f"{period('month_no')} AS period", "events", "revenue")
    )


def count_segment_transitions(
    old_labels: DataFrame, new_labels: DataFrame
) -> DataFrame:
    """Count users by their old and new ``centre_id``, including new and lapsed users."""
    movement = """CASE
        WHEN old_centre IS NULL THEN 'new'
        WHEN new_centre IS NULL THEN 'lapsed'
        WHEN old_centre = new_centre THEN 'stayed'
        ELSE 'moved' END"""
    return (
        old_labels.selectExpr("user_id", "centre_id AS old_centre")
        .join(
            new_labels.selectExpr("user_id", "centre_id AS new_centre"),
            "user_id",
            "full",
        )
        .groupBy("old_centre", "new_centre")
        .agg(*named(movement=movement, users="count(*)"))
    )
