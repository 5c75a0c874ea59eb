"""Data skipping for persisted state, so each batch reads only the state it needs.

Rows are stored sorted by ``slot``, which hashes their key into a fixed number of buckets. Each batch filters on its
own buckets, and predicate pushdown uses Parquet statistics to skip the files and pages of all other buckets.
"""

from itertools import batched

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import approx_count_distinct, broadcast, lit, pmod

from shoptrail.operators import skew

HASH_BUCKETS = 65_536

# Omit the filter when a batch spans more buckets than this, since it would prune little data.
MAX_FILTER_BUCKETS = 1_000

# For longer IN lists, Parquet pushdown would use only the minimum and maximum values.
_BUCKETS_PER_IN_LIST = 10


def _hash_bucket(key: str) -> Column:
    return pmod(F.hash(key), lit(HASH_BUCKETS))


def by_slot(rows: DataFrame, key: str = "user_id") -> DataFrame:
    """Add the ``slot`` hash bucket column, then repartition and sort by it for writing."""
    return (
        rows.withColumn("slot", _hash_bucket(key))
        .repartition("slot")
        .sortWithinPartitions("slot", key)
    )


def by_slot_in_place(rows: DataFrame, key: str = "user_id") -> DataFrame:
    """Like :func:`by_slot` but without the shuffle, for rows already evenly partitioned by an aggregation."""
    return rows.withColumn("slot", _hash_bucket(key)).sortWithinPartitions("slot", key)


def filter_by_batch_buckets(
    state_df: DataFrame, batch_df: DataFrame, key: str = "user_id"
) -> DataFrame:
    """Prune the state by hash bucket without shuffling it, returning a superset of the rows matching the batch's keys."""
    buckets = [
        bucket
        for (bucket,) in batch_df.select(_hash_bucket(key))
        .distinct()
        .limit(MAX_FILTER_BUCKETS + 1)
        .collect()
    ]
    if len(buckets) <= MAX_FILTER_BUCKETS:
        in_lists = batched(map(str, buckets or [-1]), _BUCKETS_PER_IN_LIST)
        state_df = state_df.where(
            " OR ".join(f"slot IN ({', '.join(in_list)})" for in_list in in_lists)
        )
    return state_df.drop("slot")


def filter_by_batch_keys(
    rows: DataFrame, batch_df: DataFrame, key: str = "user_id"
) -> DataFrame:
    """Return the rows whose key occurs in the batch."""
    return rows.join(batch_df.select(key).distinct(), key, "left_semi")


def prune_state_for_batch(
    state_df: DataFrame, batch_df: DataFrame, key: str = "user_id"
) -> DataFrame:
    """Prune the state to the batch's keys before a join, or return all rows if there are too many keys to broadcast.

    A shuffle-based semi join would move as many rows as the downstream join and add extra sorts to its tasks.
    """
    if batch_df.select(approx_count_distinct(key)).first()[0] > skew.BROADCAST_KEYS:
        return state_df.drop("slot")
    return filter_by_batch_buckets(state_df, batch_df, key).join(
        broadcast(batch_df.select(key).distinct()), key, "left_semi"
    )
