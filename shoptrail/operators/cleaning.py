"""Validate and clean raw events. The same functions handle batch and streaming input, without a shuffle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from shoptrail import defaults
from shoptrail.functions import named
from shoptrail.functions.labels import unknown_if_missing, price_bucket, top_category
from shoptrail.functions.times import is_valid_timestamp, utc_date, utc_hour, utc_time
from shoptrail.schemas import CLEAN_EVENT_SCHEMA

PURCHASE = "purchase"

# Plain comparisons are pushed down to the Parquet scan. NaN sorts above infinity, so the second one excludes both.
_IS_VALID_PRICE = "(price > 0 AND price < double('inf'))"
_IS_VALID_TIME = is_valid_timestamp("event_time")

IS_CLEAN = f"({_IS_VALID_PRICE} AND user_id IS NOT NULL AND {_IS_VALID_TIME})"

REJECTION_REASON = f"""CASE
    WHEN price IS NULL OR isnan(price) THEN 'price_missing'
    WHEN NOT {_IS_VALID_PRICE} THEN 'price_invalid'
    WHEN user_id IS NULL THEN 'user_missing'
    WHEN {_IS_VALID_TIME} IS NOT TRUE THEN 'time_unreadable' END"""


def clean_events(
    raw_df: DataFrame,
    *,
    keep: Sequence[str] = (),
    event_types: Sequence[str] | None = None,
    bucket_edges: tuple[float, float] = defaults.PRICE_BUCKET_EDGES,
) -> DataFrame:
    """Return the events with a finite positive price, a user id and a valid timestamp, in the clean schema.

    Duplicates and late-arriving rows are kept. So are all event types unless ``event_types`` is set, which means that
    by default "revenue" downstream is the value of everything viewed, added to a cart or purchased.
    ``keep`` lists extra columns to include: any input column, or ``event_at``, the timestamp in UTC.
    """
    if event_types is not None:
        raw_df = raw_df.where(col("event_type").isin(*event_types))
    derived = {
        "event_at": utc_time("event_time"),
        "year": "year(event_date)",
        "month": "month(event_date)",
        "hour": utc_hour("event_time"),
        "dow": "weekday(event_date)",
        "brand": unknown_if_missing("brand"),
        "category_top": top_category(unknown_if_missing("category_code")),
        "price_bucket": price_bucket("price", bucket_edges),
    }
    valid_df = raw_df.where(IS_CLEAN).select(
        "*", *named(event_date=utc_date("event_time"))
    )
    return valid_df.select(
        *named(
            **{
                name: derived.get(name, f"`{name}`")
                for name in (*CLEAN_EVENT_SCHEMA, *keep)
            }
        )
    )


def rejected_events(raw_df: DataFrame) -> DataFrame:
    """Return the rows that fail validation, unchanged, each with the first ``reason`` that applies."""
    return raw_df.select("*", *named(reason=REJECTION_REASON)).where(
        "reason IS NOT NULL"
    )
