"""Check the built-in analyses against hand-calculated results on a small synthetic dataset."""

import math

import pytest

from shoptrail.cli import ANALYSES
from shoptrail.schemas import FEATURES
from tests.support import make_event_records, rows, write_data_folder

COLUMNS = (
    "file_idx",
    "event_time",
    "event_type",
    "product_id",
    "category_code",
    "brand",
    "price",
    "user_id",
)
EVENT_ROWS = [
    (0, "2019-10-07 10:00:00", "view", 1, "toys", "acme", 10.0, 1),
    (0, "2019-10-07 10:05:00", "purchase", 1, "toys", "acme", 10.0, 1),
    (0, "2019-10-08 12:00:00", "view", 2, "toys", "zeta", 100.0, 2),
    (1, "2019-11-05 09:00:00", "purchase", 3, "garden", "zeta", 400.0, 1),
    (1, "2019-11-01 09:00:00", "purchase", 2, "toys", "zeta", 80.0, 9),
]

# Only frequency varies (mean 4, stddev sqrt(5)), so the z-scores are -3, -1, 1 and 3 times FREQUENCY_Z_SCORE_UNIT.
FREQUENCIES = {1: 1, 2: 3, 3: 5, 4: 7}
SEGMENTS = {1: 0, 2: 1, 3: 1, 4: 1}
FREQUENCY_Z_SCORE_UNIT = 1 / math.sqrt(5)

ENTROPY_OF_THIRDS = math.log2(3) - 2 / 3
USER_1_STDDEV = 390 / math.sqrt(3)

# Maps each analysis name to a filter condition and the rows expected after filtering.
EXPECTED_RESULTS = {
    "kpis_by_event_type": (
        "true",
        [("purchase", 3, 490, 49 / 60, 2, 3, 245), ("view", 2, 110, 11 / 60, 2, 2, 55)],
    ),
    "kpis_by_brand_and_bucket": (
        "brand = 'zeta' OR brand_rank = 0 AND price_bucket = 'all'",
        [
            (0, "all", None, 5, 600, 3, 3, 200),
            (1, "all", "zeta", 3, 580, 3, 2, 580 / 3),
            (1, "high", "zeta", 1, 400, 1, 1, 400),
            (1, "low", "zeta", 0, 0, 0, 0, 0),
            (1, "mid", "zeta", 2, 180, 2, 1, 90),
        ],
    ),
    "cumulative_totals_by_file": (
        "true",
        [(0, 3, 120, 2, 2, 2, 2), (1, 5, 600, 3, 3, 1, 1)],
    ),
    "sales_metrics_all_groupings": (
        "entry IN ('9', '3', 'garden', 'mid', '2019-11')",
        [
            ("bucket", "mid", 2, 180, 90, 10, 80, 100),
            ("category", "garden", 1, 400, 400, 0, 400, 400),
            ("hour", "3", 0, 0, 0, 0, 0, 0),
            ("hour", "9", 2, 480, 240, 160, 80, 400),
            ("month", "2019-11", 2, 480, 240, 160, 80, 400),
        ],
    ),
    "top_products_by_category": (
        "true",
        [
            ("garden", 3, 1, 1, 400, 1),
            ("toys", 1, 2, 2, 20, 1),
            ("toys", 2, 1, 2, 180, 2),
        ],
    ),
    "profile_merge_drift": (
        "max_gap > 0",
        [
            ("avg_price", 1, 205 - 140, 205 - 140),
            ("brand_loyalty", 1, 1 / 3, 1 / 3),
            ("entropy_cat", 1, ENTROPY_OF_THIRDS, ENTROPY_OF_THIRDS),
            ("std_price", 1, USER_1_STDDEV, USER_1_STDDEV),
        ],
    ),
    "user_category_share": (
        "user_id <= 2",
        [
            (1, "garden", 1, 1 / 3, math.log2(3) / 3),
            (1, "toys", 2, 2 / 3, math.log2(1.5) / 1.5),
            (2, "toys", 1, 1, 0),
        ],
    ),
    "split_returning_users": (
        "true",
        [(1, True, 2, 0, 1, 3), (2, False, 1, 0, 0, 1), (9, False, 1, 1, 1, 1)],
    ),
    "monthly_retention": (
        "true",
        [
            ("2019-10", 0, 2, 2, 1, 120),
            ("2019-10", 1, 2, 1, 0.5, 400),
            ("2019-11", 0, 1, 1, 1, 80),
        ],
    ),
    "session_features": (
        "user_id = 1",
        [
            (
                1,
                "s1",
                "2019-10-07 10:00:00",
                (29 * 24 - 1) * 3600,
                3,
                2,
                420,
                2,
                ENTROPY_OF_THIRDS,
                "acme",
            )
        ],
    ),
    "category_conversion": (
        "true",
        [("garden", 0, 0, 1, 0, 0), ("toys", 2, 0, 2, 1, 0.5)],
    ),
    "buyer_rfm_scores": ("true", [(1, 0, 2, 410, 3, 3, 3), (9, 4, 1, 80, 1, 1, 1)]),
    "describe_profiles": (
        "feature IN ('frequency', 'peak_hour')",
        [
            ("frequency", 4, 0, 4, math.sqrt(20 / 3), 1, 2.5, 4, 5.5, 7),
            ("peak_hour", 0, 4, *[None] * 7),
        ],
    ),
    "feature_drift": (
        "feature = 'frequency'",
        [
            (
                "frequency",
                4,
                1 / FREQUENCY_Z_SCORE_UNIT,
                5 / 3,
                math.sqrt(8) / 3,
                -7 / 3 * FREQUENCY_Z_SCORE_UNIT,
                math.sqrt(8) / 3 * FREQUENCY_Z_SCORE_UNIT,
            )
        ],
    ),
    "segment_top_brands": (
        "true",
        [
            (0, "acme", 2, 20, 1 / 21, 26 / 21),
            (0, "zeta", 1, 400, 20 / 21, 104 / 105),
            (1, "zeta", 1, 100, 1, 1.04),
        ],
    ),
    "segment_monthly_sales": (
        "true",
        [
            (-1, "2019-11", 1, 80),
            (0, "2019-10", 2, 20),
            (0, "2019-11", 1, 400),
            (1, "2019-10", 1, 100),
        ],
    ),
    "segment_migration": (
        "true",
        [(None, 10, "new", 1), (10, 10, "stayed", 2), (20, None, "lapsed", 2)],
    ),
    "segment_similarity": (
        "pairs > 0",
        [(0, 1, 3, -1 / 3), (1, 0, 3, -1 / 3), (1, 1, 6, -1 / 3)],
    ),
    "segment_radar": (
        "segment <= 1",
        [
            (0, "Seg 0", -3 * FREQUENCY_Z_SCORE_UNIT, *[0] * 7),
            (1, "Seg 1", FREQUENCY_Z_SCORE_UNIT, *[0] * 7),
        ],
    ),
    "segment_silhouette": (
        "true",
        [(0, 1, 0, 0), (1, 3, (-6 / 10 + 12 / 16 + 26 / 36) / 3, 1)],
    ),
}


@pytest.fixture(scope="module")
def shop(tmp_path_factory):
    origin = dict.fromkeys(FEATURES, 0.0)
    return write_data_folder(
        tmp_path_factory.mktemp("shop"),
        shop_events=make_event_records(
            dict(zip(COLUMNS, event)) for event in EVENT_ROWS
        ),
        stored_profiles=[
            {"user_id": user, "frequency": frequency}
            for user, frequency in FREQUENCIES.items()
        ],
        segment_labels=[
            {"user_id": user, "segment": segment} for user, segment in SEGMENTS.items()
        ],
        start_centres=[
            {**origin, "centre_id": 10, "frequency": -1.0},
            {**origin, "centre_id": 20, "frequency": 1.0},
        ],
    )


@pytest.mark.parametrize("name", EXPECTED_RESULTS)
def test_query_matches_hand_calculated_results(spark, shop, name):
    condition, expected = EXPECTED_RESULTS[name]
    assert rows(ANALYSES[name](spark, shop).where(condition)) == [
        pytest.approx(row, abs=1e-4) for row in expected
    ]
