"""KPIs over cleaned events, with exact distinct counts of users and products.

Distinct ids are counted with bitmaps: 64 consecutive ids share one 64-bit word. Words are pre-aggregated with a
bitwise OR within each task, so it shuffles at most one row per id, and up to 64 times fewer for dense ids.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

from shoptrail import defaults
from shoptrail.functions import named
from shoptrail.functions.labels import PRICE_BUCKETS, UNKNOWN
from shoptrail.functions.numbers import exact_sum, from_ticks, safe_divide, ticks
from shoptrail.operators.sales import top_brands
from shoptrail.sources.scratch import materialize
from shoptrail.sources.tables import create_local_table

KPI_COLUMNS = ("events", "revenue", "unique_users", "unique_products")

_AVG_TICKET = f"{safe_divide('revenue', 'unique_users')} AS avg_ticket"


def build_id_bitmaps(events: DataFrame, group_keys: Sequence[str] = ()) -> DataFrame:
    """Aggregate by group, id ``kind`` and ``word`` into an id bitmap (``bits``), event count and revenue in ticks."""
    return (
        events.unpivot([*group_keys, "price"], ["user_id", "product_id"], "kind", "id")
        .groupBy(*group_keys, "kind", *named(word="shiftright(id, 6)"))
        .agg(
            *named(
                bits="bit_or(shiftleft(1L, int(id & 63)))",
                events="count(*)",
                ticks=f"sum({ticks('price')})",
            )
        )
    )


def merge_bitmaps(bitmaps: DataFrame) -> DataFrame:
    """Merge outputs of :func:`build_id_bitmaps` with a bitwise OR of ``bits`` per ``kind`` and ``word``."""
    return bitmaps.groupBy("kind", "word").agg(*named(bits="bit_or(bits)"))


def aggregate_bitmaps(bitmaps: DataFrame, group_keys: Sequence[str] = ()) -> DataFrame:
    """Aggregate the output of :func:`build_id_bitmaps` into ``KPI_COLUMNS`` per group."""

    def sum_for_kind(expr: str, kind: str) -> str:
        return f"coalesce(sum({expr}) FILTER (WHERE kind = '{kind}'), 0)"

    return bitmaps.groupBy(*group_keys).agg(
        *named(
            events=sum_for_kind("events", "user_id"),
            revenue=from_ticks(sum_for_kind("ticks", "user_id")),
            unique_users=sum_for_kind("bit_count(bits)", "user_id"),
            unique_products=sum_for_kind("bit_count(bits)", "product_id"),
        )
    )


def compute_kpis(events: DataFrame, group_keys: Sequence[str] = ()) -> DataFrame:
    """Compute event count, revenue, distinct users and distinct products per group, or overall if no keys are given."""
    return aggregate_bitmaps(build_id_bitmaps(events, group_keys), group_keys)


def with_average_ticket(totals: DataFrame) -> DataFrame:
    """Add ``avg_ticket``, the total revenue per distinct user (not per event)."""
    return totals.select(
        "*", *named(avg_ticket=safe_divide("total_revenue", "unique_users"))
    )


def format_headline_kpis(overall_kpis: DataFrame) -> DataFrame:
    """Format the ungrouped output of :func:`compute_kpis` for reporting, rounding revenue to cents."""
    totals = overall_kpis.selectExpr(
        "events AS total_events",
        "bround(revenue, 2) AS total_revenue",
        "unique_users",
        "unique_products",
    )
    return with_average_ticket(totals)


def global_kpis(events: DataFrame) -> DataFrame:
    """Return a single row of headline KPIs, all zero for empty input."""
    return format_headline_kpis(compute_kpis(events))


def kpis_by_event_type(events: DataFrame) -> DataFrame:
    """Compute KPIs and share of total revenue per event type. Requires the ``event_type`` column."""
    filled_events = events.fillna(UNKNOWN, ["event_type"])
    kpis_by_type = materialize(compute_kpis(filled_events, ["event_type"]))
    total_revenue = kpis_by_type.selectExpr(exact_sum("revenue")).scalar()
    return kpis_by_type.withColumn(
        "revenue_share", col("revenue") / total_revenue
    ).selectExpr(
        "event_type",
        "events",
        "revenue",
        "revenue_share",
        "unique_users",
        "unique_products",
        _AVG_TICKET,
    )


def kpis_by_brand_and_bucket(
    events: DataFrame, num_brands: int = defaults.BRAND_CHOICES
) -> DataFrame:
    """Compute KPIs for every combination of top brand (rank 0 for all brands) and price bucket (including ``all``)."""
    spark = events.sparkSession
    top_brand_rows = (
        top_brands(events, num_brands).select("brand_rank", "brand").collect()
    )
    brand_ranks = broadcast(
        create_local_table(
            spark, top_brand_rows, {"brand_rank": "int", "brand": "string"}
        )
    )
    group_keys = ["brand_rank", "price_bucket"]

    # Build the cube from the bitmaps, which have far fewer rows than the events.
    bitmaps = build_id_bitmaps(events.join(brand_ranks, "brand", "left"), group_keys)
    cube = (
        bitmaps.withColumn(
            "brand_rank",
            F.expr("explode(IF(brand_rank IS NULL, array(0), array(0, brand_rank)))"),
        )
        .withColumn("price_bucket", F.expr("explode(array('all', price_bucket))"))
        .groupBy(*group_keys, "kind", "word")
        .agg(*named(bits="bit_or(bits)", events="sum(events)", ticks="sum(ticks)"))
    )
    all_groups = create_local_table(
        spark,
        [
            (rank, bucket, brand)
            for rank, brand in [(0, None), *top_brand_rows]
            for bucket in (*PRICE_BUCKETS, "all")
        ],
        {"brand_rank": "int", "price_bucket": "string", "brand": "string"},
    )
    return (
        all_groups.join(aggregate_bitmaps(cube, group_keys), group_keys, "left")
        .fillna(0)
        .selectExpr("*", _AVG_TICKET)
    )


def cumulative_totals_by_file(events: DataFrame) -> DataFrame:
    """Compute running totals after each source file, with counts of the users and products first seen in it."""
    previous_bits = """bit_or(bits) OVER (
        PARTITION BY kind, word ORDER BY file_idx ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""
    new_ids = build_id_bitmaps(events, ["file_idx"]).withColumn(
        "bits", F.expr(f"bits & ~coalesce({previous_bits}, 0)")
    )

    def running_sum(expr: str) -> str:
        # The unpartitioned window is safe because its input has only one row per file.
        return f"sum({expr}) OVER (ORDER BY file_idx)"

    return aggregate_bitmaps(new_ids, ["file_idx"]).select(
        "file_idx",
        *named(
            total_events=running_sum("events"),
            total_revenue=from_ticks(running_sum(ticks("revenue"))),
            unique_users=running_sum("unique_users"),
            unique_products=running_sum("unique_products"),
            new_users="unique_users",
            new_products="unique_products",
        ),
    )
