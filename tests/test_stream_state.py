"""Check that joining a micro-batch to stored state needs at most one shuffle join, regardless of batch size."""

import pytest

from shoptrail.operators import skew
from shoptrail.operators.cleaning import clean_events
from shoptrail.streaming import events
from tests.support import make_raw_events, rows

parametrize_batch_sizes = pytest.mark.parametrize(
    "broadcast_keys", [2, 1_000], ids=["large batch", "small batch"]
)


def make_event_batch(spark, user_ids):
    return clean_events(
        make_raw_events(
            spark, [{"user_id": user, "product_id": user % 7} for user in user_ids]
        )
    )


@parametrize_batch_sizes
def test_events_and_labels_are_sorted_once_each(
    spark, tmp_path, settings, monkeypatch, broadcast_keys
):
    settings("spark.sql.autoBroadcastJoinThreshold", -1)
    monkeypatch.setattr(skew, "BROADCAST_KEYS", broadcast_keys)
    labels_df = spark.range(4, 100).selectExpr(
        "id AS user_id", "int(id % 2) AS segment"
    )
    job = events.SegmentSalesJob(spark, str(tmp_path), labels_df.union(labels_df))
    changes_df = job.changes(make_event_batch(spark, [*range(10), 9]), 0)
    plan = changes_df._jdf.queryExecution().executedPlan().toString()
    assert rows(changes_df) == [
        (-1, "2019-10", 4, 40.0),
        (0, "2019-10", 3, 30.0),
        (1, "2019-10", 4, 40.0),
    ]
    assert plan.count("Sort [") == 2


@parametrize_batch_sizes
def test_stored_ids_absent_from_batch_are_counted_once(
    spark, tmp_path, monkeypatch, broadcast_keys
):
    monkeypatch.setattr(skew, "BROADCAST_KEYS", broadcast_keys)
    job = events.GlobalKpisJob(spark, str(tmp_path))
    job.apply(make_event_batch(spark, range(0, 1_000, 50)), 0)
    job.apply(make_event_batch(spark, range(500, 1_500, 25)), 1)
    assert rows(job.result(), "unique_users", "unique_products") == [(50, 7)]
