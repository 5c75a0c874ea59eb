"""Distributions of raw features: summary statistics, box plots and histograms. Only finite values are included."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from shoptrail import defaults
from shoptrail.functions import named
from shoptrail.functions.numbers import finite_or_null, safe_divide
from shoptrail.operators.quantiles import Summary, exact_quantiles, summarise_groups
from shoptrail.operators.shaping import unpivot_features
from shoptrail.schemas import FEATURES, NUMERIC_PROFILE_COLUMNS
from shoptrail.sources.scratch import materialize
from shoptrail.sources.tables import create_local_table

SUMMARY_QUANTILES = {
    "min_value": 0.0,
    "q1_value": 0.25,
    "median_value": 0.5,
    "q3_value": 0.75,
    "max_value": 1.0,
}

# Floating-point error can put a value on a bin's lower edge below it by up to this fraction of the bin width.
_BIN_EDGE_TOLERANCE = 1e-12


def describe(
    profiles: DataFrame, features: Sequence[str] = NUMERIC_PROFILE_COLUMNS
) -> DataFrame:
    """Return one row per feature with value and missing counts, mean, sample standard deviation and exact quartiles."""
    values = unpivot_features(profiles, features)
    summaries = {(feature,): Summary() for feature in features} | summarise_groups(
        values
    )
    quantiles = exact_quantiles(values, summaries, list(SUMMARY_QUANTILES.values()))
    null_quantiles = [None] * len(SUMMARY_QUANTILES)
    rows = [
        (
            *group,
            stats.count,
            stats.missing,
            stats.mean,
            stats.sample_deviation,
            *quantiles.get(group, null_quantiles),
        )
        for group, stats in summaries.items()
    ]
    schema = {"feature": "string", "value_count": "bigint", "missing_count": "bigint"}
    schema |= dict.fromkeys(["mean_value", "std_value", *SUMMARY_QUANTILES], "double")
    return create_local_table(profiles.sparkSession, rows, schema)


def feature_drift(
    baseline: DataFrame, current: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Compare each feature's mean and population standard deviation in two sets of profiles, to tell when to refit.

    ``mean_shift`` is the change in the mean in baseline standard deviations, and ``std_ratio`` is the current standard
    deviation over the baseline one. A saved scaler remains valid for the current profiles while they are near 0 and 1.
    """
    values = unpivot_features(baseline, features).selectExpr("*", "'old' AS side")
    values = values.union(
        unpivot_features(current, features).selectExpr("*", "'new'")
    ).where("value IS NOT NULL")
    moments = {
        f"{side}_{name}": f"{agg_func}(value) FILTER (WHERE side = '{side}')"
        for side in ("old", "new")
        for name, agg_func in (("mean", "avg"), ("std", "stddev_pop"))
    }
    metrics = named(
        mean_shift="try_divide(new_mean - old_mean, old_std)",
        std_ratio="try_divide(new_std, old_std)",
    )
    return values.groupBy("feature").agg(*named(**moments)).select("*", *metrics)


def box_stats(members: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Compute the exact five-number summary of each feature in each segment."""
    values = unpivot_features(
        materialize(members.selectExpr("segment", *features)), features, ["segment"]
    )
    summaries = summarise_groups(values)
    quantiles = exact_quantiles(values, summaries, list(SUMMARY_QUANTILES.values()))
    rows = [
        (*group, summaries[group].count, *group_quantiles)
        for group, group_quantiles in quantiles.items()
    ]
    schema = {"segment": "int", "feature": "string", "value_count": "bigint"}
    return create_local_table(
        members.sparkSession, rows, schema | dict.fromkeys(SUMMARY_QUANTILES, "double")
    )


def histogram(
    members: DataFrame,
    feature: str = defaults.HISTOGRAM_FEATURE,
    bins: int = defaults.HISTOGRAM_BINS,
    *,
    shared_range: bool = True,
) -> DataFrame:
    """Count the members of each segment in equal-width bins of one feature. Empty bins are omitted.

    The bins span the range of all members, or with ``shared_range=False`` each segment's own. A bin includes
    its lower edge, and the last one its upper edge too. If all values are equal, they fall in bin 1.
    """
    values = materialize(
        members.select("segment", *named(value=finite_or_null(feature))).where(
            "value IS NOT NULL"
        )
    )
    range_per_segment = values.groupBy("segment").agg(
        *named(low="min(value)", high="max(value)")
    )
    if shared_range:
        global_range = named(low="min(low) OVER ()", high="max(high) OVER ()")
        range_per_segment = range_per_segment.select("segment", *global_range)

    def edge_expr(index: str) -> str:
        return f"IF({index} = {bins}, high, low + (high - low) * ({index}) / {bins})"

    position = safe_divide(f"(value - low) * {bins}", "high - low")
    return (
        values.join(broadcast(range_per_segment), "segment")
        .groupBy(
            "segment",
            "low",
            "high",
            *named(
                bin_no=f"int(least(floor({position} + {_BIN_EDGE_TOLERANCE}) + 1, {bins}))"
            ),
        )
        .agg(*named(users="count(*)"))
        .select(
            "segment",
            "bin_no",
            *named(bin_low=edge_expr("bin_no - 1"), bin_high=edge_expr("bin_no")),
            "users",
        )
    )


def drilldown(
    members: DataFrame,
    feature: str = defaults.HISTOGRAM_FEATURE,
    bins: int = defaults.HISTOGRAM_BINS,
) -> DataFrame:
    """Compute each segment's histogram over its own range, with every bin's ``share`` of the segment."""
    counts = histogram(members, feature, bins, shared_range=False)
    return counts.select(
        "*", *named(share="users / sum(users) OVER (PARTITION BY segment)")
    )
