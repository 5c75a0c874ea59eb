"""Tests for user profiles, profile merging and other per-user metrics."""

import math

import pytest

from shoptrail.operators import customers, profiles, sales
from shoptrail.operators.cleaning import clean_events
from shoptrail.queries import inputs
from shoptrail.schemas import PROFILE_SCHEMA
from tests import two_months
from tests.support import assert_same_rows, make_df, make_raw_events, rows
from tests.usage import collect_completed_stages

SINGLE_EVENT_PROFILE = (
    2,
    1,
    300.5,
    300.5,
    0,
    300.5,
    300.5,
    12,
    1,
    0,
    "unknown",
    1,
    23,
    1,
    "high",
)

# This user has ties on brand, hour and price bucket, and the first-seen value is never the lowest.
TIE_BREAK_PROFILE = (
    4,
    2,
    60.5,
    30.25,
    28.6378,
    10,
    50.5,
    12,
    1,
    1,
    "zeta",
    0.5,
    15,
    0,
    "mid",
)


def test_exact_profiles(spark):
    returning_user = (
        1,
        3,
        450,
        150,
        132.2876,
        50,
        300,
        12,
        11,
        0.9183,
        "acme",
        0.6667,
        9,
        0.3333,
        "mid",
    )
    assert rows(profiles.user_profiles(two_months.events(spark))) == [
        returning_user,
        SINGLE_EVENT_PROFILE,
        TIE_BREAK_PROFILE,
    ]


def test_merged_profiles_use_unweighted_mean_across_files(spark):
    returning_user = (
        1,
        3,
        450,
        137.5,
        88.38835,
        50,
        300,
        12,
        1,
        0.5,
        "zeta",
        0.75,
        10,
        0.25,
        "low",
    )
    assert rows(profiles.merged_file_profiles(two_months.events(spark))) == [
        returning_user,
        SINGLE_EVENT_PROFILE,
        TIE_BREAK_PROFILE,
    ]


def test_avg_price_rounds_half_to_even(spark):
    prices = {1: [0.1] * 7 + [0.11], 2: [0.1] * 7 + [0.13]}
    raw_df = make_raw_events(
        spark,
        [
            {"user_id": user, "price": price}
            for user in prices
            for price in prices[user]
        ],
    )
    assert rows(
        profiles.user_profiles(clean_events(raw_df)), "user_id", "avg_price"
    ) == [(1, 0.1012), (2, 0.1038)]


def test_stddev_is_numerically_stable_for_large_prices(spark):
    raw_df = make_raw_events(
        spark,
        [{"price": 1e9 + offset} for offset in (1, 2, 3)]
        + [{"user_id": 2, "price": 2999.99}] * 99,
    )
    assert rows(
        profiles.user_profiles(clean_events(raw_df)), "user_id", "std_price"
    ) == [(1, 1.0), (2, 0.0)]


def test_merged_partial_aggregates_match_exact_profiles(spark, odd):
    events_df = inputs.events(spark, odd)
    partials_df = profiles.profile_tallies(
        events_df.repartition(5), ["file_idx", "user_id"]
    ).drop("file_idx")
    merged_df = profiles.profiles_from_aggregates(profiles.merge_tallies(partials_df))
    assert_same_rows(merged_df, profiles.user_profiles(events_df), tolerance=0)


def test_merging_single_file_matches_exact_profiles(spark, odd):
    events_df = inputs.events(spark, odd).where("file_idx = 1")
    assert_same_rows(
        profiles.merged_file_profiles(events_df),
        profiles.user_profiles(events_df),
        tolerance=0,
    )


def test_season_upsert_handles_null_and_non_finite_values(spark):
    stored = [
        {
            "user_id": 1,
            "frequency": None,
            "avg_price": math.nan,
            "top_brand": "old",
            "peak_hour": None,
        },
        {
            "user_id": 2,
            "frequency": 3,
            "avg_price": 1.0,
            "top_brand": None,
            "peak_hour": 5,
        },
        {
            "user_id": 3,
            "frequency": 1,
            "avg_price": math.inf,
            "top_brand": "old",
            "peak_hour": 5,
        },
    ]
    season_profile = {
        "frequency": 3,
        "avg_price": 2.0,
        "top_brand": "new",
        "peak_hour": 9,
    }
    incoming = [{"user_id": user, **season_profile} for user in (1, 2, 4)]
    merged_df = profiles.add_season(
        make_df(spark, stored, PROFILE_SCHEMA), make_df(spark, incoming, PROFILE_SCHEMA)
    )
    assert rows(
        merged_df,
        "user_id",
        "action",
        "frequency",
        "avg_price",
        "top_brand",
        "peak_hour",
    ) == [
        (1, "update", 3, 2.0, "new", 9),
        (2, "update", 6, 1.5, None, 5),
        (3, "keep", 1, None, "old", 5),
        (4, "insert", 3, 2.0, "new", 9),
    ]


def test_calendar_span_handles_year_boundary(spark):
    assert rows(customers.activity_calendar(two_months.events(spark)))[:2] == [
        (1, "2019-12", "2020-01", 1, 2, 0),
        (2, "2019-12", "2019-12", 1, 1, 1),
    ]


@pytest.mark.parametrize(
    ("spend", "scores"),
    [
        ([7], [1]),
        ([1, 2, 3, 4, 5], [1, 2, 3, 4, 5]),
        ([1, 1, 1, 2, 2, 9, 10], [1, 1, 1, 3, 3, 4, 5]),
    ],
)
def test_rfm_scores_count_only_buyers_ranked_strictly_lower(spark, spend, scores):
    raw_df = make_raw_events(
        spark, [{"user_id": user, "price": price} for user, price in enumerate(spend)]
    )
    scored_df = customers.rfm_scores(clean_events(raw_df, keep=["event_at"]))
    assert rows(scored_df, "user_id", "m_score") == list(enumerate(scores))


def test_profiles_and_price_buckets_round_extreme_prices_consistently(spark):
    events_df = clean_events(
        make_raw_events(spark, [{"price": 0.00015}, {"price": 1e305}])
    )
    assert rows(
        profiles.user_profiles(events_df), "min_price", "max_price", "total_spend"
    ) == [(0.0002, 1e305, 1e305)]
    assert rows(
        sales.price_bucket_stats(events_df).where("events > 0"), "min_price"
    ) == [(0.0002,), (1e305,)]


def test_merged_profiles_shuffle_events_once_for_non_skewed_users(spark, generated):
    events_df = inputs.events(spark, generated)
    stages = collect_completed_stages(
        spark, lambda: profiles.merged_file_profiles(events_df).collect()
    )
    assert (
        sum(stage.shuffleWriteRecords() for stage in stages) < 1.2 * events_df.count()
    )


def test_skew_handling_does_not_change_merged_profiles(spark, odd):
    events_df = inputs.events(spark, odd)
    expected_df = profiles.merge_profiles(
        profiles.user_profiles(events_df, by=["file_idx"]), "file_idx"
    )
    assert_same_rows(profiles.merged_file_profiles(events_df, busy_user=5), expected_df)
