"""Joins and aggregations that handle data skew from hot keys."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, pmod, xxhash64

from shoptrail.sources.scratch import materialize

ROWS_PER_LANE = 100_000
BROADCAST_KEYS = 100_000


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: str = "inner",
    rows_per_lane: int = ROWS_PER_LANE,
) -> DataFrame:
    """Inner or left join ``df`` with ``lookup_df`` on a numeric key, salting keys with over ``rows_per_lane`` rows.

    The salt is derived from a hash of the row, so it is deterministic across task retries. The ``lookup_df`` rows
    of a hot key are replicated for each salt value. ``df`` is scanned more than once.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"Only inner and left joins can be spread, not {how!r}")
    hot_key_counts = df.groupBy(key).count().where(f"count > {rows_per_lane}")
    salt_counts = hot_key_counts.selectExpr(
        key, f"ceil(count / {rows_per_lane}) AS lanes"
    )
    num_hot_keys = salt_counts.count()
    if not num_hot_keys:
        return df.join(lookup_df, key, how)

    if num_hot_keys <= BROADCAST_KEYS:
        salt_counts = broadcast(salt_counts)
    row_salt = pmod(xxhash64(*df.columns), expr("coalesce(lanes, 1)"))
    all_salts = expr("explode(sequence(0L, coalesce(lanes, 1) - 1))")
    salted_df = (
        df.join(salt_counts, key, "left").withColumn("lane", row_salt).drop("lanes")
    )
    replicated_df = (
        lookup_df.join(salt_counts, key, "left")
        .withColumn("lane", all_salts)
        .drop("lanes")
    )
    return salted_df.join(replicated_df, [key, "lane"], how).drop("lane")


def aggregate_skewed_keys(
    df: DataFrame,
    key: str,
    aggregate: Callable[[DataFrame], DataFrame],
    skew_threshold: int = ROWS_PER_LANE,
) -> DataFrame:
    """Apply a chain of aggregations whose grouping columns all include ``key``, using a single shuffle.

    Keys with more than ``skew_threshold`` rows are processed separately, with map-side partial aggregation and
    one shuffle per aggregation. ``df`` is scanned more than once.
    """
    hot_keys = materialize(
        df.groupBy(key)
        .count()
        .where(f"count > {skew_threshold}")
        .selectExpr(f"{key} AS hot_key")
    )
    num_hot_keys = hot_keys.count()
    if not num_hot_keys:
        return aggregate(df.repartition(key))

    if num_hot_keys <= BROADCAST_KEYS:
        hot_keys = broadcast(hot_keys)
    non_skewed_df, skewed_df = (
        df.join(hot_keys, expr(f"{key} <=> hot_key"), how)
        for how in ("left_anti", "left_semi")
    )
    return aggregate(non_skewed_df.repartition(key)).union(aggregate(skewed_df))
