"""Tests for session profiles."""

import pytest

from shoptrail.operators import customers
from shoptrail.operators.cleaning import clean_events
from tests.support import make_raw_events, rows
from tests.usage import collect_completed_stages

SELECTED_COLUMNS = ["user_session", "event_type", "event_at"]


def test_single_event_session_writes_one_row_per_shuffle(spark):
    events_df = clean_events(
        make_raw_events(spark, [{"user_session": f"s{n}"} for n in range(200)]),
        keep=SELECTED_COLUMNS,
    )
    stages = collect_completed_stages(
        spark, customers.session_profiles(events_df).collect
    )
    assert sum(stage.shuffleWriteRecords() for stage in stages) == 2 * 200


def test_session_metrics_aggregate_across_brand_category_product_combinations(spark):
    combinations = [
        ("m", "x", 1),
        ("z", "x", 1),
        ("a", "y", 2),
        ("a", "y", None),
        ("z", "y", 2),
        ("b", "w", 3),
    ]
    overrides = [
        {
            "user_session": "s",
            **dict(zip(("brand", "category_code", "product_id"), values)),
        }
        for values in combinations
    ]
    sessions_df = customers.session_profiles(
        clean_events(make_raw_events(spark, overrides), keep=SELECTED_COLUMNS)
    )
    actual = rows(sessions_df, "events", "unique_products", "top_brand", "entropy_cat")
    assert actual == [(6, 3, "z", pytest.approx(1.4591479))]
