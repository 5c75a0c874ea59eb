"""Approximate versions of queries that are expensive to compute exactly at scale."""

from pyspark.sql import DataFrame, SparkSession

from shoptrail.operators import sketches
from shoptrail.plans import ingest
from shoptrail.plans.workspace import Workspace
from shoptrail.queries import inputs


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct user and product counts overall, per file and per category from saved sketches."""
    id_sketches = ingest.save_id_sketches(
        inputs.events(spark, data_dir), Workspace.temporary(spark, "sketches")
    )
    return sketches.estimate_distinct_counts(id_sketches)


def approx_feature_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median of each model feature in a single scan."""
    return sketches.approximate_medians(inputs.profiles(spark, data_dir))


def approx_segment_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics per segment and feature, using approximate quartiles with bounded rank error."""
    return sketches.approximate_box_stats(inputs.members(spark, data_dir))


def approx_frequent_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the products that account for at least 0.2% of all events, using bounded memory."""
    return sketches.frequent_products(inputs.events(spark, data_dir))
