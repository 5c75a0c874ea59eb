"""Approximate aggregations using mergeable sketches, for when exact results are too expensive."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from shoptrail.functions import named
from shoptrail.operators.shaping import unpivot_features, fill_missing_groups
from shoptrail.schemas import FEATURES
from shoptrail.sources.tables import create_local_table

# 2**14 HyperLogLog registers: at most 16 KiB per sketch, with a standard error of 0.8%.
REGISTER_BITS = 14

# The relative rank error of a quantile sketch is at most 1 / accuracy.
MEDIAN_ACCURACY = 5_000
QUARTILE_ACCURACY = 500

# Minimum share of events for a product to count as frequent.
MIN_FREQUENT_SHARE = 0.002

# Dimensions of the count-min sketch used to prune infrequent products: depth, and counters per frequent product.
SKETCH_DEPTH = 3
COUNTERS_PER_PRODUCT = 16


def id_sketches(events: DataFrame) -> DataFrame:
    """Build HLL sketches of user and product ids per source file (``category_top`` null) and per file and category."""
    agg_exprs = named(
        events="count(*)",
        users=f"hll_sketch_agg(user_id, {REGISTER_BITS})",
        products=f"hll_sketch_agg(product_id, {REGISTER_BITS})",
    )
    return (
        events.groupBy("file_idx", "category_top")
        .agg(*agg_exprs)
        .groupingSets(
            [["file_idx"], ["file_idx", "category_top"]], "file_idx", "category_top"
        )
        .agg(
            *named(
                events="sum(events)",
                users="hll_union_agg(users)",
                products="hll_union_agg(products)",
            )
        )
    )


def estimate_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Merge :func:`id_sketches` into event counts and approximate distinct counts: overall, per file and per category."""
    file_sketches = sketches.where("category_top IS NULL")
    category_sketches = sketches.where("category_top IS NOT NULL")
    entries = (
        file_sketches.selectExpr("*", "'total' AS dimension", "'all' AS entry")
        .union(file_sketches.selectExpr("*", "'file'", "string(file_idx)"))
        .union(category_sketches.selectExpr("*", "'category'", "category_top"))
    )
    agg_exprs = named(
        events="sum(events)",
        approx_users="hll_sketch_estimate(hll_union_agg(users))",
        approx_products="hll_sketch_estimate(hll_union_agg(products))",
    )
    total_group = create_local_table(
        sketches.sparkSession,
        [("total", "all")],
        {"dimension": "string", "entry": "string"},
    )
    return fill_missing_groups(
        entries.groupBy("dimension", "entry").agg(*agg_exprs), total_group
    )


def approximate_medians(
    profiles: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Compute each feature's approximate median and exact counts of valid and missing values in one scan."""
    agg_exprs = named(
        value_count="count(value)",
        missing_count="count(*) - count(value)",
        approx_median=f"percentile_approx(value, 0.5, {MEDIAN_ACCURACY})",
    )
    medians = unpivot_features(profiles, features).groupBy("feature").agg(*agg_exprs)
    return fill_missing_groups(
        medians,
        create_local_table(profiles.sparkSession, zip(features), {"feature": "string"}),
    )


def approximate_box_stats(
    members: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Compute approximate quartiles and the exact count, min and max per segment and feature in one scan."""
    quartiles = f"percentile_approx(value, array(0.25, 0.5, 0.75), {QUARTILE_ACCURACY})"
    agg_exprs = named(
        value_count="count(*)",
        min_value="min(value)",
        q1_value=f"{quartiles}[0]",
        median_value=f"{quartiles}[1]",
        q3_value=f"{quartiles}[2]",
        max_value="max(value)",
    )
    values = unpivot_features(members, features, ["segment"]).where("value IS NOT NULL")
    return values.groupBy("segment", "feature").agg(*agg_exprs)


def frequent_products(
    events: DataFrame, min_share: float = MIN_FREQUENT_SHARE
) -> DataFrame:
    """Find products with at least ``min_share`` of all product events (heavy hitters) without counting every product.

    The first scan builds a count-min sketch whose size depends only on ``min_share``. Hash collisions can only
    increase a counter, so every counter of a frequent product reaches the threshold, and at most ``1 / min_share``
    counters per row can do so. The second scan counts only the products whose counters all reach the threshold.
    """
    products = events.where("product_id IS NOT NULL").select("product_id")
    width = int(COUNTERS_PER_PRODUCT / min_share)
    bucket_exprs = {
        f"row_{row}": f"pmod(xxhash64(product_id, {row}), {width})"
        for row in range(SKETCH_DEPTH)
    }
    frequent_buckets = (
        products.select(*named(**bucket_exprs))
        .unpivot([], None, "sketch_row", "counter")
        .groupBy("sketch_row", "counter")
        .agg(*named(events="count(*)"))
        .select("*", *named(total="sum(events) OVER (PARTITION BY sketch_row)"))
        .where(f"events / total >= {min_share}")
        .collect()
    )
    for row, bucket_expr in bucket_exprs.items():
        bucket_ids = [
            str(bucket.counter)
            for bucket in frequent_buckets
            if bucket.sketch_row == row
        ]
        products = products.where(
            f"{bucket_expr} IN ({', '.join(bucket_ids)})" if bucket_ids else "false"
        )
    total = frequent_buckets[0].total if frequent_buckets else 0
    return (
        products.groupBy("product_id")
        .agg(*named(approx_events="count(*)", total_events=f"{total}L"))
        .where(f"try_divide(approx_events, total_events) >= {min_share}")
    )
