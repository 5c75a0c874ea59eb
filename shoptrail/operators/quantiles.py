"""Exact quantiles of a few very large groups, without sorting a group or holding it in one task.

Spark's ``percentile`` collects a group's distinct values in one buffer. Here each target rank has a
*bracket*, a range of values known to contain it. Each scan splits all brackets into bins and keeps the bin
containing each rank. A scan shuffles only bin counts and narrows a bracket by a factor of a few thousand, so
even billions of values need only a few scans, and a small group needs one.

``values`` is always a DataFrame with a ``value`` column, null where missing. Its other columns form the group key,
such as a feature or a segment and a feature. Results are Python values, keyed by tuples of those columns.
"""

import math
from bisect import bisect_right
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast

from shoptrail.functions import named
from shoptrail.functions.numbers import finite_or_null, double_literal
from shoptrail.sources.tables import create_local_table

BINS = 4_096
MAX_GROUPS = 10_000

# Accuracy of approx_percentile for the initial median estimate: the relative rank error is at most 1 / accuracy.
GUESS_ACCURACY = 1_000

GroupKey = tuple


@dataclass(frozen=True)
class Summary:
    """Summary statistics for one group. If it has no values, all fields except the counts are None."""

    count: int = 0
    missing: int = 0
    mean: float | None = None
    scatter: float | None = None
    """The sum of squared deviations from the mean."""
    low: float | None = None
    high: float | None = None

    @property
    def sample_deviation(self) -> float | None:
        """The sample standard deviation, or None if there are fewer than two values."""
        return math.sqrt(self.scatter / (self.count - 1)) if self.count > 1 else None


@dataclass(frozen=True)
class _Bracket:
    """A range ``[low, high]`` containing ``count`` of a group's values, whose ranks start at ``below``."""

    group: GroupKey
    low: float
    high: float
    below: int
    count: int
    ranks: tuple[int, ...]

    def known(self) -> dict[int, float]:
        """Return the value of each target rank that the bracket's bounds already determine."""
        bounds = {self.below: self.low, self.below + self.count - 1: self.high}
        return {
            rank: bounds.get(rank, self.low)
            for rank in self.ranks
            if rank in bounds or self.low == self.high
        }


def _group_columns(values: DataFrame) -> dict[str, str]:
    return {name: dtype for name, dtype in values.dtypes if name != "value"}


def _summary_aggregates(value: str) -> dict[str, str]:
    return {
        "count": f"count({value})",
        "missing": f"count(*) - count({value})",
        "mean": f"avg({value})",
        "scatter": f"var_pop({value}) * count({value})",
        "low": f"min({value})",
        "high": f"max({value})",
    }


def summarise_groups(values: DataFrame) -> dict[GroupKey, Summary]:
    """Compute summary statistics for every group in a single scan."""
    keys = list(_group_columns(values))
    agg_exprs = named(**_summary_aggregates("value"))
    rows = (
        values.groupBy(keys)
        .agg(*agg_exprs)
        .orderBy(keys)
        .limit(MAX_GROUPS + 1)
        .collect()
    )
    if len(rows) > MAX_GROUPS:
        raise ValueError(f"Exact quantiles are meant for at most {MAX_GROUPS} groups")
    return {row[: len(keys)]: Summary(*row[len(keys) :]) for row in rows}


def order_statistics(
    values: DataFrame,
    summaries: Mapping[GroupKey, Summary],
    ranks: Mapping[GroupKey, Sequence[int]],
    bins: int = BINS,
) -> dict[GroupKey, list[float]]:
    """Return the values at the given zero-based ranks of each group's sorted values."""
    resolved = {group: {} for group in ranks}
    brackets = [
        _Bracket(
            group,
            summaries[group].low,
            summaries[group].high,
            0,
            summaries[group].count,
            tuple(set(targets)),
        )
        for group, targets in ranks.items()
    ]
    while brackets:
        for bracket in brackets:
            resolved[bracket.group].update(bracket.known())
        unresolved = [
            bracket for bracket in brackets if len(bracket.known()) < len(bracket.ranks)
        ]
        brackets = _refine_brackets(values, unresolved, bins) if unresolved else []
    return {
        group: [resolved[group][rank] for rank in targets]
        for group, targets in ranks.items()
    }


def _refine_brackets(
    values: DataFrame, brackets: Sequence[_Bracket], bins: int
) -> list[_Bracket]:
    """Split the brackets into bins in one scan, and return the bins that contain a target rank."""
    key_schema = _group_columns(values)
    ranges = create_local_table(
        values.sparkSession,
        [
            (*bracket.group, i, bracket.low, bracket.high, bracket.count <= bins)
            for i, bracket in enumerate(brackets)
        ],
        {
            **key_schema,
            "bracket": "int",
            "low": "double",
            "high": "double",
            "bin_per_value": "boolean",
        },
    )
    rank_offsets = ", ".join(
        f"array({', '.join(f'{rank - b.below}L' for rank in b.ranks)})"
        for b in brackets
    )
    matched_bins = (
        values.join(broadcast(ranges), list(key_schema))
        .where("value BETWEEN low AND high")
        .groupBy(
            "bracket",
            *named(
                bin=f"IF(bin_per_value, value, width_bucket(value, low, high, {bins}))"
            ),
        )
        .agg(*named(size="count(*)", low="min(value)", high="max(value)"))
        .select(
            "*",
            *named(before="sum(size) OVER (PARTITION BY bracket ORDER BY bin) - size"),
        )
        .where(
            f"exists(array({rank_offsets})[bracket], place -> place >= before AND place < before + size)"
        )
        .collect()
    )
    refined = []
    for row in matched_bins:
        parent = brackets[row.bracket]
        start_rank = parent.below + row.before
        bin_ranks = tuple(
            rank for rank in parent.ranks if start_rank <= rank < start_rank + row.size
        )
        refined.append(
            _Bracket(parent.group, row.low, row.high, start_rank, row.size, bin_ranks)
        )
    return refined


def exact_quantiles(
    values: DataFrame,
    summaries: Mapping[GroupKey, Summary],
    probabilities: Sequence[float],
    bins: int = BINS,
) -> dict[GroupKey, list[float]]:
    """Compute exact quantiles for each group in ``summaries`` that has values.

    Quantile p is interpolated linearly at position ``(n - 1) * p`` of the n sorted values.
    """
    positions = {
        group: [(summary.count - 1) * probability for probability in probabilities]
        for group, summary in summaries.items()
        if summary.count
    }
    ranks = {
        group: [*map(math.floor, targets), *map(math.ceil, targets)]
        for group, targets in positions.items()
    }
    order_stats = order_statistics(values, summaries, ranks, bins)
    return {
        group: [
            lower + (upper - lower) * (position % 1)
            for position, lower, upper in zip(
                targets, order_stats[group], order_stats[group][len(probabilities) :]
            )
        ]
        for group, targets in positions.items()
    }


class ColumnStatistics:
    """Summary statistics and exact medians for selected DataFrame columns, treating non-finite values as missing.

    The scan that computes ``summaries`` also estimates a narrow range around each median, so up to about a million
    rows need only one more scan. An inaccurate estimate costs extra scans but does not affect the result.
    """

    def __init__(self, df: DataFrame, columns: Sequence[str]):
        self._values = df.select(
            *named(**{column: finite_or_null(column) for column in columns})
        )
        percentile_args = f"array({0.5 - 2 / GUESS_ACCURACY}, {0.5 + 2 / GUESS_ACCURACY}), {GUESS_ACCURACY}"
        agg_exprs = (
            f"struct({', '.join(_summary_aggregates(column).values())}, approx_percentile({column}, {percentile_args}))"
            for column in columns
        )
        stats_by_column = dict(
            zip(columns, self._values.selectExpr(*agg_exprs).first())
        )
        self.summaries = {
            column: Summary(*stats[:-1]) for column, stats in stats_by_column.items()
        }
        self._guesses = {column: stats[-1] for column, stats in stats_by_column.items()}

    def medians(self, columns: Sequence[str], bins: int = 2 * BINS) -> dict[str, float]:
        """Return the exact median of each given column, omitting columns with no values."""
        counts = {
            column: self.summaries[column].count
            for column in columns
            if self.summaries[column].count
        }
        ranges = {
            column: (*self._guesses[column], 6 * count // GUESS_ACCURACY)
            for column, count in counts.items()
        }
        medians = {}
        while ranges:
            histograms = self._histograms(ranges, bins)
            ranges = {}
            for column, histogram in histograms.items():
                cum_counts, count = (
                    list(accumulate(size for _, _, size in histogram)),
                    counts[column],
                )
                lower, upper = (
                    histogram[bisect_right(cum_counts, rank)]
                    for rank in ((count - 1) // 2, count // 2)
                )
                # If the two middle values are in different bins, they are the lower bin's max and the upper bin's min.
                if lower[1] <= upper[0]:
                    medians[column] = lower[1] + (upper[0] - lower[1]) / 2
                else:
                    ranges[column] = lower
        return medians

    def _histograms(
        self, ranges: Mapping[str, tuple], bins: int
    ) -> dict[str, list[tuple]]:
        """Return ``(min, max, count)`` for each bin of each column's range, including underflow and overflow bins."""

        def build_stack_args(
            column: str, low: float, high: float, range_count: int
        ) -> str:
            low = double_literal(low)
            high = double_literal(high)
            bin_expr = (
                column
                if range_count <= bins
                else f"width_bucket({column}, {low}, {high}, {bins})"
            )
            side_expr = f"int({column} > {high}) - int({column} < {low})"
            return f"'{column}', {side_expr}, double(IF({column} BETWEEN {low} AND {high}, {bin_expr}, 0)), {column}"

        stack_args = ", ".join(
            build_stack_args(column, *bounds) for column, bounds in ranges.items()
        )
        values = self._values.selectExpr(
            f"stack({len(ranges)}, {stack_args}) AS (name, side, bin, value)"
        )
        grouped = values.where("value IS NOT NULL").groupBy("name", "side", "bin")
        histograms = {column: [] for column in ranges}
        for column, _, _, *bin_stats in grouped.agg(
            F.min("value"), F.max("value"), F.count("*")
        ).collect():
            histograms[column].append(tuple(bin_stats))
        return {column: sorted(histogram) for column, histogram in histograms.items()}
