"""Top-N brand and product rankings by month, category and segment."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from shoptrail import defaults
from shoptrail.functions import named
from shoptrail.functions.numbers import exact_sum
from shoptrail.functions.times import month_number, period
from shoptrail.operators.segments import filter_valid_labels
from shoptrail.operators.shaping import revenue_sort_order, top_n_per_group
from shoptrail.operators.skew import salted_join
from shoptrail.sources.scratch import materialize

TOP_PRODUCTS = 10


def top_brands_by_month(
    events: DataFrame, count: int = defaults.TOP_BRANDS
) -> DataFrame:
    """Return each month's top brands by revenue, with their revenue share and previous month's rank.

    The previous rank may exceed ``count``. It is computed by counting the brands that ranked at least as high
    that month, so that no task has to sort all the brands of a month.
    """
    sort_order = revenue_sort_order("brand")
    monthly = events.groupBy("brand", *named(month_no=month_number())).agg(
        *named(revenue=exact_sum("price"))
    )
    monthly = materialize(monthly)
    totals = monthly.groupBy("month_no").agg(*named(month_revenue=exact_sum("revenue")))
    top_brands = top_n_per_group(monthly, ["month_no"], count, sort_order, "brand_rank")

    sort_key = f"struct({', '.join(sort_order)})"
    previous_month = monthly.select(
        "brand", *named(month_no="month_no + 1", standing=sort_key)
    )
    previous_sort_keys = previous_month.selectExpr("month_no", "standing AS rival")
    previous_ranks = (
        salted_join(
            previous_sort_keys,
            previous_month.join(top_brands, ["month_no", "brand"], "left_semi"),
            "month_no",
        )
        .groupBy("month_no", "brand")
        .agg(*named(previous_rank="int(count_if(rival <= standing))"))
    )
    return (
        top_brands.join(totals, "month_no")
        .join(previous_ranks, ["month_no", "brand"], "left")
        .selectExpr(
            f"{period('month_no')} AS period",
            "brand",
            "brand_rank",
            "revenue",
            "revenue / month_revenue AS revenue_share",
            "previous_rank",
        )
    )


def top_products_by_category(events: DataFrame, count: int = TOP_PRODUCTS) -> DataFrame:
    """Return the top products by revenue in each top-level category, with event and distinct user counts."""
    product_stats = (
        events.where("product_id IS NOT NULL")
        .groupBy("category_top", "product_id")
        .agg(
            *named(
                events="count(*)",
                revenue=exact_sum("price"),
                unique_users="count(DISTINCT user_id)",
            )
        )
    )
    ranked = top_n_per_group(
        product_stats,
        ["category_top"],
        count,
        revenue_sort_order("product_id"),
        "product_rank",
    )
    return ranked.select(
        "category_top",
        "product_id",
        "product_rank",
        "events",
        "revenue",
        "unique_users",
    )


def segment_top_brands(
    events: DataFrame,
    labels: DataFrame,
    count: int = defaults.TOP_BRANDS,
    num_segments: int = defaults.NUM_SEGMENTS,
) -> DataFrame:
    """Return each segment's top brands by revenue, with their share of the segment's revenue.

    ``lift`` divides that share by the brand's share among all labelled users. Events are pre-aggregated by user
    and brand before the join to labels, so even the most active user contributes only one row per brand.
    """
    by_segment = materialize(
        events.groupBy("user_id", "brand")
        .agg(*named(revenue=exact_sum("price")))
        .join(filter_valid_labels(labels, num_segments), "user_id")
        .groupBy("segment", "brand")
        .agg(*named(revenue=exact_sum("revenue")))
    )
    segment_revenue = by_segment.groupBy("segment").agg(
        *named(segment_revenue=exact_sum("revenue"))
    )
    segment_totals = segment_revenue.select(
        "*", *named(all_revenue="sum(segment_revenue) OVER ()")
    )
    with_brand_totals = by_segment.select(
        "*", *named(brand_revenue="sum(revenue) OVER (PARTITION BY brand)")
    )
    return (
        top_n_per_group(
            with_brand_totals,
            ["segment"],
            count,
            revenue_sort_order("brand"),
            "brand_rank",
        )
        .join(broadcast(segment_totals), "segment")
        .selectExpr(
            "segment",
            "brand",
            "brand_rank",
            "revenue",
            "revenue / segment_revenue AS revenue_share",
            "(revenue / segment_revenue) / (brand_revenue / all_revenue) AS lift",
        )
    )
