"""Sales aggregates of clean events by brand, category, hour, month and price bucket."""

from pyspark.sql import DataFrame

from shoptrail import defaults
from shoptrail.functions import named
from shoptrail.functions.labels import PRICE_BUCKETS
from shoptrail.functions.numbers import exact_mean, exact_sum
from shoptrail.functions.times import month_number, period
from shoptrail.operators.shaping import revenue_sort_order, top_n, fill_missing_groups
from shoptrail.sources.tables import create_local_table

HOURS = range(24)

MEASURES = {
    "events": "count(*)",
    "revenue": exact_sum("price"),
    "mean_price": exact_mean("price"),
    "std_price": "stddev_pop(price)",
    "min_price": "min(price)",
    "max_price": "max(price)",
}
VOLUME_MEASURES = ("events", "revenue", "mean_price")
PRICE_STATISTICS = ("mean_price", "std_price", "min_price", "max_price")

# Maps each dimension of the long-format metrics table to its grouping column and the string expression for its entries.
_DIMENSIONS = {
    "brand": ("brand", "brand"),
    "category": ("category_top", "category_top"),
    "hour": ("hour", "string(hour)"),
    "month": ("month_no", period("month_no")),
    "bucket": ("price_bucket", "price_bucket"),
}


def _aggregate_measures(
    events: DataFrame, keys: list[str], *measures: str
) -> DataFrame:
    return events.groupBy(keys).agg(
        *named(**{name: MEASURES[name] for name in measures})
    )


def revenue_by_brand(events: DataFrame) -> DataFrame:
    """Compute total revenue per brand."""
    return _aggregate_measures(events, ["brand"], "revenue")


def count_by_category(events: DataFrame) -> DataFrame:
    """Count events per top-level category."""
    return _aggregate_measures(events, ["category_top"], "events")


def rank_brands(revenues: DataFrame, count: int = defaults.TOP_BRANDS) -> DataFrame:
    """Return the top ``count`` rows of :func:`revenue_by_brand`, breaking ties by name."""
    return top_n(revenues, count, revenue_sort_order("brand"), "brand_rank").select(
        "brand", "brand_rank", "revenue"
    )


def rank_categories(
    counts: DataFrame, count: int = defaults.TOP_CATEGORIES
) -> DataFrame:
    """Return the top ``count`` rows of :func:`count_by_category`, breaking ties by name."""
    ranked = top_n(counts, count, ["-events", "category_top"], "category_rank")
    return ranked.select("category_top", "category_rank", "events")


def top_brands(events: DataFrame, count: int = defaults.TOP_BRANDS) -> DataFrame:
    """Return the top brands by revenue."""
    return rank_brands(revenue_by_brand(events), count)


def top_categories(
    events: DataFrame, count: int = defaults.TOP_CATEGORIES
) -> DataFrame:
    """Return the top-level categories with the most events."""
    return rank_categories(count_by_category(events), count)


def hourly_stats(events: DataFrame) -> DataFrame:
    """Compute event count, revenue and mean price for each of the 24 hours of the day, in UTC."""
    hours = create_local_table(events.sparkSession, zip(HOURS), {"hour": "int"})
    return fill_missing_groups(
        _aggregate_measures(events, ["hour"], *VOLUME_MEASURES), hours
    )


def monthly_stats(events: DataFrame) -> DataFrame:
    """Compute event count, revenue and mean price for each calendar month that has events."""
    monthly = _aggregate_measures(events, ["year", "month"], *VOLUME_MEASURES)
    return monthly.selectExpr(
        "year", "month", f"{period(month_number())} AS period", *VOLUME_MEASURES
    )


def round_bucket_stats(stats: DataFrame) -> DataFrame:
    """Round price bucket statistics to four decimal places for reporting, using half-even rounding."""
    rounded_exprs = {name: f"bround({name}, 4)" for name in PRICE_STATISTICS}
    return stats.select("price_bucket", "events", *named(**rounded_exprs))


def price_bucket_stats(events: DataFrame) -> DataFrame:
    """Compute the count, mean, population standard deviation, min and max of prices in each of the three buckets."""
    buckets = create_local_table(
        events.sparkSession, zip(PRICE_BUCKETS), {"price_bucket": "string"}
    )
    stats = _aggregate_measures(events, ["price_bucket"], "events", *PRICE_STATISTICS)
    return round_bucket_stats(fill_missing_groups(stats, buckets))


def aggregate_metrics(events: DataFrame) -> DataFrame:
    """Compute all measures for the grand total and for each ``dimension`` and ``entry`` that has events.

    Grouping sets cover every dimension in one scan and one shuffle. The input may be a streaming DataFrame.
    """
    keys = [key for key, _ in _DIMENSIONS.values()]
    dimension_cases = " ".join(
        f"WHEN grouping({key}) = 0 THEN '{name}'"
        for name, (key, _) in _DIMENSIONS.items()
    )
    entry_cases = " ".join(
        f"WHEN grouping({key}) = 0 THEN {entry}" for key, entry in _DIMENSIONS.values()
    )
    labels = {
        "dimension": f"CASE {dimension_cases} ELSE 'total' END",
        "entry": f"CASE {entry_cases} ELSE 'all' END",
    }
    return (
        events.select("*", *named(month_no=month_number()))
        .groupingSets([[], *([key] for key in keys)], *keys)
        .agg(*named(**labels, **MEASURES))
        .drop(*keys)
    )


def fill_missing_entries(metrics: DataFrame) -> DataFrame:
    """Zero-fill the output of :func:`aggregate_metrics` so that the total, all hours and all price buckets appear."""
    required_entries = [
        ("total", "all"),
        *(("hour", str(hour)) for hour in HOURS),
        *(("bucket", bucket) for bucket in PRICE_BUCKETS),
    ]
    entries = create_local_table(
        metrics.sparkSession,
        required_entries,
        {"dimension": "string", "entry": "string"},
    )
    return fill_missing_groups(metrics, entries)


def sales_metrics(events: DataFrame) -> DataFrame:
    """Return all sales aggregates in one long-format table, with no top-N limit."""
    return fill_missing_entries(aggregate_metrics(events))
