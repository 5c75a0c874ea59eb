"""Schemas of the tables shared between jobs."""

from collections.abc import Mapping

ColumnTypes = Mapping[str, str]

# The nine columns of an exported CSV file.
CSV_COLUMNS = {
    "event_time": "string",
    "event_type": "string",
    "product_id": "bigint",
    "category_id": "bigint",
    "category_code": "string",
    "brand": "string",
    "price": "double",
    "user_id": "bigint",
    "user_session": "string",
}

# Event lineage: the sequence number across the whole input, and the source file index.
LINEAGE_COLUMNS = {"event_seq": "bigint", "file_idx": "int"}

RAW_EVENT_SCHEMA = {**LINEAGE_COLUMNS, **CSV_COLUMNS}

CLEAN_EVENT_SCHEMA = {
    **LINEAGE_COLUMNS,
    "product_id": "bigint",
    "brand": "string",
    "price": "double",
    "user_id": "bigint",
    "year": "int",
    "month": "int",
    "hour": "int",
    "dow": "int",
    "category_top": "string",
    "price_bucket": "string",
}

PROFILE_SCHEMA = {
    "user_id": "bigint",
    "frequency": "bigint",
    "total_spend": "double",
    "avg_price": "double",
    "std_price": "double",
    "min_price": "double",
    "max_price": "double",
    "last_month": "int",
    "span_months": "int",
    "entropy_cat": "double",
    "top_brand": "string",
    "brand_loyalty": "double",
    "peak_hour": "int",
    "weekend_ratio": "double",
    "dominant_bucket": "string",
}

NUMERIC_PROFILE_COLUMNS = tuple(
    name
    for name, dtype in PROFILE_SCHEMA.items()
    if dtype != "string" and name != "user_id"
)

# Profile columns used as model features, in feature vector order.
FEATURES = (
    "frequency",
    "total_spend",
    "avg_price",
    "std_price",
    "entropy_cat",
    "brand_loyalty",
    "weekend_ratio",
    "peak_hour",
)
Z_SCORE_COLUMNS = tuple(f"z_{feature}" for feature in FEATURES)
UNIT_VECTOR_COLUMNS = tuple(f"u_{feature}" for feature in FEATURES)

LABEL_SCHEMA = {"user_id": "bigint", "segment": "int"}

# Cluster centre coordinates are z-scores, but their columns use the unprefixed feature names.
CENTRE_SCHEMA = {"centre_id": "bigint", **dict.fromkeys(FEATURES, "double")}


def to_ddl(schema: ColumnTypes) -> str:
    """Convert a mapping of column names to types into a Spark DDL schema string."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in schema.items())
