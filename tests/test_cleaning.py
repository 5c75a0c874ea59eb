"""Test the event cleaning rules. All events, including the corrupted ones, are synthetic test data."""

import math

from shoptrail.operators.cleaning import clean_events, rejected_events
from shoptrail.operators.quality import quality_by_file
from tests.support import make_raw_events, rows


def clean_column_values(spark, column, values, *output_columns, **options):
    clean_df = clean_events(
        make_raw_events(spark, [{column: value} for value in values]), **options
    )
    return [row[1:] for row in rows(clean_df, "event_seq", *output_columns)]


def test_time_parts_are_in_utc_with_monday_as_zero(spark):
    cases = {
        "2019-12-07 09:00:00 UTC": (2019, 12, 9, 5),
        "2019-12-08T23:59:59Z": (2019, 12, 23, 6),
        "2019-12-09 00:00:00": (2019, 12, 0, 0),
        "2019-10-01T02:00:00+05:30": (2019, 9, 20, 0),
        "2019-12-31 23:45:00-00:30": (2020, 1, 0, 2),
        "2020-02-29T12:00:00 UTC": (2020, 2, 12, 5),
        "2020-03-08 02:30:00": (2020, 3, 2, 6),
    }
    assert clean_column_values(
        spark, "event_time", cases, "year", "month", "hour", "dow"
    ) == list(cases.values())


def test_rejects_malformed_and_invalid_timestamps(spark):
    invalid_timestamps = [
        None,
        "",
        "2019-02-29 10:00:00",
        "2019-11-31 10:00:00 UTC",
        "2019-13-01 10:00:00",
        "2020-01-01 24:00:00",
        "2020-01-01 23:59:60",
        "2020-01-01",
        "2020-1-1 10:00:00",
        "2020-01-01 10:00:00.5",
        "2020-01-01 10:00:00 utc",
        "2020-01-01 10:00:00+0530",
        "2020-01-01 10:00:00+05:60",
        " 2020-01-01 10:00:00",
        "2020-01-01 10:00:00\n",
    ]
    assert clean_column_values(spark, "event_time", invalid_timestamps) == []


def test_price_bucket_upper_bounds_are_inclusive(spark):
    prices = [5e-324, 50.0, 50.000001, 300.0, 300.01]
    assert clean_column_values(spark, "price", prices, "price_bucket") == [
        ("low",),
        ("low",),
        ("mid",),
        ("mid",),
        ("high",),
    ]
    assert clean_column_values(
        spark, "price", [1.0, 1.5, 3.0], "price_bucket", bucket_edges=(1, 2)
    ) == [
        ("low",),
        ("mid",),
        ("high",),
    ]


def test_only_null_markers_are_replaced_with_unknown(spark):
    null_markers = [None, "", "NA", "N/A", "NULL", "null", "NaN", "nan"]
    other_values = ["na", " NA", "Null", " "]
    expected = ["unknown"] * len(null_markers) + other_values
    assert clean_column_values(
        spark, "brand", null_markers + other_values, "brand"
    ) == list(zip(expected))


def test_top_category_is_prefix_before_first_dot(spark):
    cases = {
        "a.b.c": "a",
        "plain": "plain",
        ".x": "",
        "NA.x": "NA",
        "NA": "unknown",
        " a .b": " a ",
    }
    assert clean_column_values(spark, "category_code", cases, "category_top") == list(
        zip(cases.values())
    )


def test_event_types_are_matched_exactly(spark):
    event_types = ["purchase", "Purchase", "purchase ", None, "cart"]
    options = {"keep": ["event_type"], "event_types": ["purchase", "cart"]}
    assert clean_column_values(
        spark, "event_type", event_types, "event_type", **options
    ) == [("purchase",), ("cart",)]


def test_each_row_is_clean_or_rejected_by_first_failed_rule(spark):
    raw_df = make_raw_events(
        spark,
        [
            {"price": math.nan, "user_id": None, "event_time": "?"},
            {"price": None},
            {"price": math.inf, "user_id": None},
            {"price": 0.0},
            {"user_id": None, "event_time": None},
            {"event_time": None},
            {
                "product_id": None,
                "brand": None,
                "category_code": None,
                "event_type": None,
                "user_session": None,
            },
        ],
    )
    reasons = [
        "price_missing",
        "price_missing",
        "price_invalid",
        "price_invalid",
        "user_missing",
        "time_unreadable",
    ]
    assert rows(rejected_events(raw_df), "event_seq", "reason") == list(
        enumerate(reasons)
    )
    assert rejected_events(raw_df).columns == [*raw_df.columns, "reason"]
    assert rows(clean_events(raw_df), "event_seq") == [(6,)]


def test_duplicates_are_counted_in_the_later_file(spark):
    invalid_fields = {"price": math.nan, "brand": None}
    raw_df = make_raw_events(
        spark, [{}, invalid_fields, {"file_idx": 1}, {"file_idx": 1, **invalid_fields}]
    )
    assert rows(
        quality_by_file(raw_df),
        "file_idx",
        "raw_rows",
        "repeated_rows",
        "clean_rows",
        "late_rows",
    ) == [
        (0, 2, 0, 1, 0),
        (1, 2, 2, 1, 1),
    ]
