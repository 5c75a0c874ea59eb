"""User behaviour profiles: fourteen features covering spend, recency, diversity, loyalty and activity patterns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from shoptrail.functions import named
from shoptrail.functions.numbers import (
    entropy_bits,
    exact_mean,
    exact_sum,
    finite_or_null,
    from_ticks,
    safe_divide,
    round_half_even,
    round_price,
    round_ratio,
    ticks,
)
from shoptrail.functions.times import is_weekend
from shoptrail.operators.shaping import unpivot_features, fill_missing_groups
from shoptrail.operators.skew import ROWS_PER_LANE, aggregate_skewed_keys
from shoptrail.operators.tallies import mode_expr, count_by_facet, within
from shoptrail.schemas import PROFILE_SCHEMA
from shoptrail.sources.scratch import save_scratch_table
from shoptrail.sources.tables import create_local_table

PLACES = 4
FACETS = ("price_bucket", "brand", "category_top", "hour")

# Features that are approximate after a merge. Numbers are compared by absolute difference, modes by equality.
DRIFTING_NUMBERS = (
    "avg_price",
    "std_price",
    "entropy_cat",
    "brand_loyalty",
    "weekend_ratio",
    "span_months",
)
DRIFTING_MODES = ("peak_hour", "top_brand", "dominant_bucket")


def profile_tallies(
    events: DataFrame, owner: Sequence[str] = ("user_id",)
) -> DataFrame:
    """Compute the partial aggregates needed for exact profiles. ``scatter`` is the sum of squared price deviations."""
    return count_by_facet(
        events,
        owner,
        FACETS,
        ticks=f"sum({ticks('price')})",
        scatter="var_pop(price) * count(*)",
        min_price="min(price)",
        max_price="max(price)",
        first_month="min(month)",
        last_month="max(month)",
        weekend_events=f"count_if({is_weekend()})",
    )


def merge_tallies(tallies: DataFrame) -> DataFrame:
    """Merge the :func:`profile_tallies` of several event sets into the partial aggregates of their union."""
    group_cols = ["user_id", *FACETS]
    window_clause = f"OVER (PARTITION BY {', '.join(group_cols)})"
    mean_delta = from_ticks(
        f"ticks / events - sum(ticks) {window_clause} / sum(events) {window_clause}"
    )
    agg_exprs = named(
        events="sum(events)",
        first_seq="min(first_seq)",
        ticks="sum(ticks)",
        scatter="sum(scatter + events * shift * shift)",
        min_price="min(min_price)",
        max_price="max(max_price)",
        first_month="min(first_month)",
        last_month="max(last_month)",
        weekend_events="sum(weekend_events)",
    )
    return (
        tallies.select("*", *named(shift=mean_delta))
        .groupBy(group_cols)
        .agg(*agg_exprs)
    )


def profiles_from_aggregates(
    tallies: DataFrame, owner: Sequence[str] = ("user_id",)
) -> DataFrame:
    """Aggregate :func:`profile_tallies` into one profile per ``owner`` key, rounded to four decimal places."""

    def sum_expr(measure: str) -> str:
        return f"sum({within('price_bucket', measure)})"

    event_count = sum_expr("events")
    total_ticks = sum_expr("ticks")
    bucket_spend = from_ticks("ticks")
    spend = from_ticks(total_ticks)
    ss_between = f"{sum_expr(f'{bucket_spend} * {bucket_spend} / events')} - {spend} * {spend} / {event_count}"
    variance = safe_divide(
        f"{sum_expr('scatter')} + greatest({ss_between}, 0D)", f"{event_count} - 1"
    )
    features = named(
        frequency=event_count,
        total_spend=from_ticks(total_ticks, PLACES),
        avg_price=from_ticks(f"{total_ticks} / {event_count}", PLACES),
        std_price=round_half_even(f"sqrt({variance})", PLACES),
        min_price=round_price("min(min_price)", PLACES),
        max_price=round_price("max(max_price)", PLACES),
        last_month="max(last_month)",
        span_months="greatest(max(last_month) - min(first_month), 1)",
        entropy_cat=round_half_even(
            entropy_bits(within("category_top", "events")), PLACES
        ),
        top_brand=mode_expr("brand"),
        brand_loyalty=round_ratio(
            f"max({within('brand', 'events')})", event_count, PLACES
        ),
        peak_hour=mode_expr("hour"),
        weekend_ratio=round_ratio(sum_expr("weekend_events"), event_count, PLACES),
        dominant_bucket=mode_expr("price_bucket"),
    )
    return tallies.groupBy(*owner).agg(*features)


def user_profiles(events: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute each user's exact profile from clean events, optionally grouped by the ``by`` columns as well.

    ``last_month`` and ``span_months`` use month numbers without the year; for spans in calendar months see
    :func:`shoptrail.operators.customers.activity_calendar`.
    """
    group_cols = [*by, "user_id"]
    return profiles_from_aggregates(profile_tallies(events, group_cols), group_cols)


def merge_profiles(partial_profiles: DataFrame, order: str, **extras: str) -> DataFrame:
    """Merge partial profiles from separate periods into one profile per user, without the underlying events.

    The numeric column ``order`` sorts the partial profiles chronologically. Counts, sums, minima and maxima merge
    exactly. Means and ratios are averaged without weighting, the peak hour is the earliest non-null value, and
    the top brand and price bucket come from the profile with the most events, the earliest if tied. Null numbers
    are ignored. ``extras`` are additional aggregate expressions over each user's partial profiles.
    """
    frequency_sort_key = f"struct(frequency, -{order})"
    agg_exprs = named(
        **extras,
        frequency="sum(frequency)",
        total_spend=exact_sum("total_spend"),
        avg_price=exact_mean("avg_price"),
        std_price=exact_mean("std_price"),
        min_price="min(min_price)",
        max_price="max(max_price)",
        last_month="max(last_month)",
        span_months="max(span_months)",
        entropy_cat=exact_mean("entropy_cat"),
        top_brand=f"max_by(top_brand, {frequency_sort_key})",
        brand_loyalty=exact_mean("brand_loyalty"),
        peak_hour=f"min_by(peak_hour, {order}) FILTER (WHERE peak_hour IS NOT NULL)",
        weekend_ratio=exact_mean("weekend_ratio"),
        dominant_bucket=f"max_by(dominant_bucket, {frequency_sort_key})",
    )
    return partial_profiles.groupBy("user_id").agg(*agg_exprs)


def merged_file_profiles(
    events: DataFrame, busy_user: int = ROWS_PER_LANE, **extras: str
) -> DataFrame:
    """Compute user profiles per source file, then merge them with :func:`merge_profiles`.

    Most users have more partial aggregate rows than events, so their events are shuffled instead, and only once.
    Users with more than ``busy_user`` events are pre-aggregated map-side. The threshold does not affect the result.
    """

    def build_merged_profiles(df: DataFrame) -> DataFrame:
        return merge_profiles(user_profiles(df, by=["file_idx"]), "file_idx", **extras)

    return aggregate_skewed_keys(events, "user_id", build_merged_profiles, busy_user)


def measure_merge_drift(events: DataFrame) -> DataFrame:
    """Measure the per-feature error of merged profiles against exact ones, for users present in multiple files."""
    keys = ["file_idx", "user_id"]
    partials = save_scratch_table(profile_tallies(events, keys), "tallies")
    merged = merge_profiles(
        profiles_from_aggregates(partials, keys), "file_idx", files="count(*)"
    ).where("files > 1")
    error_exprs = {
        **{name: f"abs(merged.{name} - exact.{name})" for name in DRIFTING_NUMBERS},
        **{name: f"int(merged.{name} != exact.{name})" for name in DRIFTING_MODES},
    }
    joined = merged.alias("merged").join(
        profiles_from_aggregates(merge_tallies(partials)).alias("exact"), "user_id"
    )
    drift = (
        unpivot_features(joined.select(*named(**error_exprs)), list(error_exprs))
        .groupBy("feature")
        .agg(*named(users="count(*)", mean_gap="avg(value)", max_gap="max(value)"))
    )
    return fill_missing_groups(
        drift,
        create_local_table(
            events.sparkSession, zip(error_exprs), {"feature": "string"}
        ),
    )


def nullify_non_finite(profiles: DataFrame) -> DataFrame:
    """Replace NaN and infinite profile values with null."""
    double_cols = [name for name, dtype in PROFILE_SCHEMA.items() if dtype == "double"]
    return profiles.withColumns(
        {name: expr(finite_or_null(name)) for name in double_cols}
    )


def add_season(stored_profiles: DataFrame, season_profiles: DataFrame) -> DataFrame:
    """Upsert a new season's profiles into the stored ones. ``action`` is ``keep``, ``insert`` or ``update``."""
    existing = nullify_non_finite(stored_profiles).selectExpr(
        *PROFILE_SCHEMA, "0 AS side"
    )
    incoming = nullify_non_finite(season_profiles).selectExpr(
        *PROFILE_SCHEMA, "1 AS side"
    )
    action = "CASE WHEN max(side) = 0 THEN 'keep' WHEN min(side) = 1 THEN 'insert' ELSE 'update' END"
    return merge_profiles(existing.unionByName(incoming), "side", action=action)
