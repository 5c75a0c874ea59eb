"""Transformations shared across reports: ranking, zero-filling missing groups and unpivoting features."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from shoptrail.functions import named
from shoptrail.functions.numbers import finite_or_null, round_half_even
from shoptrail.sources.scratch import materialize


def revenue_sort_order(tie_breaker: str) -> list[str]:
    """Return sort expressions for descending revenue, rounded to four decimals to ignore floating-point error."""
    return [f"-{round_half_even('revenue', 4)}", tie_breaker]


def top_n(
    df: DataFrame, count: int, order_by: Sequence[str], rank_col: str
) -> DataFrame:
    """Return the first ``count`` rows by the ``order_by`` expressions (ascending), numbered from 1 in ``rank_col``.

    The limit is applied within each partition first, so the global window processes at most ``count`` rows.
    """
    top_df = df.orderBy(*map(expr, order_by)).limit(count)
    return top_df.selectExpr(
        "*", f"row_number() OVER (ORDER BY {', '.join(order_by)}) AS {rank_col}"
    )


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    count: int,
    order_by: Sequence[str],
    rank_col: str,
) -> DataFrame:
    """Return the first ``count`` rows of each group, ranked as in :func:`top_n`.

    For counts up to ``spark.sql.optimizer.windowGroupLimitThreshold`` (1000 by default), Spark applies the
    group limit within each partition before the shuffle.
    """
    window = f"PARTITION BY {', '.join(keys)} ORDER BY {', '.join(order_by)}"
    return df.selectExpr("*", f"row_number() OVER ({window}) AS {rank_col}").where(
        f"{rank_col} <= {count}"
    )


def add_row_numbers(df: DataFrame, order_by: Sequence[str], rank_col: str) -> DataFrame:
    """Number all rows from 1 by the ``order_by`` expressions (ascending), without a single-partition sort."""
    sorted_df = df.orderBy(*map(expr, order_by))
    indexed_df = materialize(
        sorted_df.select(
            "*",
            *named(task="spark_partition_id()", row="monotonically_increasing_id()"),
        )
    )
    # The global window and the broadcast are small: one row per partition.
    partition_stats = indexed_df.groupBy("task").agg(
        *named(size="count(*)", last_row="max(row)")
    )
    offsets = broadcast(
        partition_stats.selectExpr(
            "task", "sum(size) OVER (ORDER BY task) - last_row AS shift"
        )
    )
    return indexed_df.join(offsets, "task").select(
        *df.columns, *named(**{rank_col: "row + shift"})
    )


def fill_missing_groups(metrics_df: DataFrame, groups_df: DataFrame) -> DataFrame:
    """Add a row of zeros for each group in ``groups_df`` that is missing from ``metrics_df``."""
    return groups_df.join(metrics_df, groups_df.columns, "full").fillna(0)


def unpivot_features(
    df: DataFrame, features: Sequence[str], keys: Sequence[str] = (), prefix: str = ""
) -> DataFrame:
    """Unpivot features to long format: the keys, ``feature`` and ``value``. Non-finite values become null.

    Each value is read from the column named ``prefix + feature``.
    """
    values = df.select(
        *keys,
        *named(**{feature: finite_or_null(prefix + feature) for feature in features}),
    )
    return values.unpivot(list(keys), None, "feature", "value")
