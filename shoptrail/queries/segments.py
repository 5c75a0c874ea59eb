"""Descriptive statistics and quality metrics for the saved segments."""

from pyspark.sql import DataFrame, SparkSession

from shoptrail.operators import distributions, profiles, rankings, segments
from shoptrail.plans import segmentation
from shoptrail.plans.workspace import Workspace
from shoptrail.queries import inputs


def assign_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each user to the nearest saved cluster centre without refitting the centres."""
    return inputs.model(spark, data_dir).score(inputs.profiles(spark, data_dir))


def users_with_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the labelled profiles partitioned by segment and read them back."""
    workspace = Workspace.temporary(spark, "audiences")
    segmentation.export_audiences(
        inputs.profiles(spark, data_dir), inputs.labels(spark, data_dir), workspace
    )
    return segmentation.load_audience(spark, workspace)


def segment_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number and share of users in each segment."""
    return segments.segment_sizes(inputs.members(spark, data_dir))


def segment_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics of each standardized feature per segment."""
    return segments.segment_stats(inputs.member_vectors(spark, data_dir))


def segment_radar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each segment's mean z-scores in wide format, for a radar chart."""
    return segments.segment_radar(inputs.member_vectors(spark, data_dir))


def segment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics of each unscaled feature per segment."""
    return segments.segment_summary(inputs.members(spark, data_dir))


def segment_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact five-number summary of each feature per segment, for box plots."""
    return distributions.box_stats(inputs.members(spark, data_dir))


def segment_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 40-bin histogram of total spend per segment, with bin edges shared across segments."""
    return distributions.histogram(inputs.members(spark, data_dir))


def segment_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 40-bin histogram of total spend over each segment's own range."""
    return distributions.drilldown(inputs.members(spark, data_dir))


def segment_top_brands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each segment's top brands by revenue, with their revenue share and lift."""
    return rankings.segment_top_brands(
        inputs.events(spark, data_dir), inputs.labels(spark, data_dir)
    )


def segment_monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate events and revenue by segment and month, with unlabelled users under segment -1."""
    return segments.segment_sales(
        inputs.events(spark, data_dir), inputs.labels(spark, data_dir)
    )


def segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count segment transitions from the stored season to the event log's season, using the saved centres."""
    model = inputs.model(spark, data_dir)
    current_profiles = profiles.user_profiles(inputs.events(spark, data_dir))
    return segments.count_segment_transitions(
        model.score(inputs.profiles(spark, data_dir)), model.score(current_profiles)
    )


def segment_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean cosine similarity within and between segments."""
    return segments.segment_similarity(inputs.member_vectors(spark, data_dir))


def segment_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each segment's mean silhouette score and the number of users with a negative score."""
    return segments.segment_silhouette(inputs.member_vectors(spark, data_dir))
