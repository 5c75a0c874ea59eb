"""Check sales metrics against hand-calculated results."""

import pytest

from shoptrail.operators import kpis, rankings, sales
from shoptrail.operators.cleaning import clean_events
from tests import two_months
from tests.support import make_raw_events, rows


def events(spark, overrides):
    return clean_events(make_raw_events(spark, overrides))


def test_average_ticket_is_revenue_per_user(spark):
    assert rows(kpis.global_kpis(two_months.events(spark))) == [
        (6, 811.0, 3, 5, 811 / 3)
    ]


def test_rankings_break_ties_by_name(spark):
    df = two_months.events(spark)
    assert rows(sales.top_brands(df, 2)) == [("acme", 1, 410.0), ("unknown", 2, 300.5)]
    assert rows(sales.top_categories(df, 3)) == [
        ("apparel", 3, 1),
        ("appliances", 1, 2),
        ("electronics", 2, 2),
    ]


def test_empty_hours_are_zero_filled_and_empty_months_are_omitted(spark):
    df = two_months.events(spark)
    active_hours = {
        7: (1, 10, 10),
        9: (2, 400, 200),
        10: (1, 50, 50),
        15: (1, 50.5, 50.5),
        23: (1, 300.5, 300.5),
    }
    assert rows(sales.hourly_stats(df)) == [
        (hour, *active_hours.get(hour, (0, 0, 0))) for hour in range(24)
    ]
    assert rows(sales.monthly_stats(df)) == [
        (2019, 12, "2019-12", 5, 711, 142.2),
        (2020, 1, "2020-01", 1, 100, 100),
    ]


def test_price_buckets_use_population_stddev(spark):
    assert rows(sales.price_bucket_stats(two_months.events(spark))) == [
        ("high", 1, 300.5, 0, 300.5, 300.5),
        ("low", 2, 30, 20, 10, 50),
        ("mid", 3, 150.1667, 107.8582, 50.5, 300),
    ]


def test_sums_of_cents_are_exact_regardless_of_partitioning(spark):
    df = events(spark, [{"price": price} for price in [0.1, 0.2, 0.7, 19.99] * 250])
    for num_partitions in (1, 7):
        assert rows(sales.revenue_by_brand(df.repartition(num_partitions))) == [
            ("acme", 5247.5)
        ]


def test_revenue_handles_extreme_prices(spark):
    df = events(
        spark, [{"brand": "dust", "price": 1e-9}, {"brand": "moon", "price": 1e40}] * 2
    )
    revenues = dict(rows(sales.revenue_by_brand(df)))
    assert revenues == pytest.approx({"dust": 2e-9, "moon": 2e40}, rel=1e-12, abs=0)


def test_distinct_counts_handle_ids_at_bitmap_word_boundaries(spark):
    ids = [0, 1, 31, 32, 63, 64, 127, -1, -64, -65, 2**32, 2**63 - 1, -(2**63)]
    df = events(
        spark,
        [{"user_id": id_value, "product_id": id_value or None} for id_value in ids * 2],
    )
    assert rows(kpis.compute_kpis(df), "unique_users", "unique_products") == [(13, 12)]


def test_previous_rank_includes_ranks_outside_top_n_and_uses_only_prior_month(spark):
    records = [
        ("2019-12", "a", 3),
        ("2019-12", "b", 2),
        ("2019-12", "c", 2),
        ("2020-01", "c", 1),
        ("2020-03", "c", 1),
    ]
    overrides = [
        {"event_time": f"{month}-01 00:00:00", "brand": brand, "price": price}
        for month, brand, price in records
    ]
    assert rows(
        rankings.top_brands_by_month(events(spark, overrides), 1),
        "period",
        "brand",
        "previous_rank",
    ) == [
        ("2019-12", "a", None),
        ("2020-01", "c", 3),
        ("2020-03", "c", None),
    ]
