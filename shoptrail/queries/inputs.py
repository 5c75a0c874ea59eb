"""Input table loaders. Each table is a Parquet file or directory named ``<table>.parquet`` in the data directory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from shoptrail.operators import cleaning, kmeans, scaling, segments
from shoptrail.operators.model import SegmentModel
from shoptrail.schemas import (
    CENTRE_SCHEMA,
    LABEL_SCHEMA,
    PROFILE_SCHEMA,
    RAW_EVENT_SCHEMA,
    to_ddl,
)

TABLE_SCHEMAS = {
    # The raw event log, and the events from resent monthly files.
    "shop_events": RAW_EVENT_SCHEMA,
    "resent_events": RAW_EVENT_SCHEMA,
    # Text files from the landing directories, one row per line.
    "export_lines": {
        "line_id": "bigint",
        "folder": "string",
        "path": "string",
        "line": "string",
    },
    # Text files from a single directory of resent monthly exports.
    "resent_lines": {"line_id": "bigint", "path": "string", "line": "string"},
    # Profiles from a previous season, segment labels from a previous model, and manually defined cluster centres.
    "stored_profiles": PROFILE_SCHEMA,
    "segment_labels": LABEL_SCHEMA,
    "start_centres": CENTRE_SCHEMA,
}


def location(data_dir: str, table_name: str) -> str:
    """Return the path of a table listed in ``TABLE_SCHEMAS``."""
    return f"{data_dir}/{table_name}.parquet"


def table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table using its schema from ``TABLE_SCHEMAS``."""
    return spark.read.schema(to_ddl(TABLE_SCHEMAS[table_name])).parquet(
        location(data_dir, table_name)
    )


def events(spark: SparkSession, data_dir: str, keep: Sequence[str] = ()) -> DataFrame:
    """Load and clean the event log."""
    return cleaning.clean_events(table(spark, data_dir, "shop_events"), keep=keep)


def load_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and clean the purchase events, keeping their timestamps."""
    raw_events = table(spark, data_dir, "shop_events")
    return cleaning.clean_events(
        raw_events, keep=["event_at"], event_types=[cleaning.PURCHASE]
    )


def profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the stored profiles."""
    return table(spark, data_dir, "stored_profiles")


def labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the saved segment labels."""
    return table(spark, data_dir, "segment_labels")


def centres(spark: SparkSession, data_dir: str) -> kmeans.Centres:
    """Load the saved cluster centres."""
    return kmeans.read_centres(table(spark, data_dir, "start_centres"))


def model(spark: SparkSession, data_dir: str) -> SegmentModel:
    """Build a segment model from the saved centres and a scaler fitted on the stored profiles."""
    return SegmentModel(
        scaling.fit_scaler(profiles(spark, data_dir)), centres(spark, data_dir)
    )


def vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the stored profiles and standardize their features to z-scores."""
    return scaling.standardize(profiles(spark, data_dir))


def members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the stored profiles that have a valid segment label."""
    return segments.label(profiles(spark, data_dir), labels(spark, data_dir))


def member_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the z-scores of :func:`members`, standardized over all stored profiles."""
    return segments.label(vectors(spark, data_dir), labels(spark, data_dir))
