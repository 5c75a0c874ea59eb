"""User profiles and activity metrics computed from the event log."""

from pyspark.sql import DataFrame, SparkSession

from shoptrail.operators import customers, profiles
from shoptrail.queries import inputs


def user_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each user's exact profile from their full event history."""
    return profiles.user_profiles(inputs.events(spark, data_dir))


def user_features_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one profile per user and source file."""
    return profiles.user_profiles(inputs.events(spark, data_dir), by=["file_idx"])


def buyer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build user profiles from purchase events only."""
    return profiles.user_profiles(inputs.load_purchases(spark, data_dir))


def profile_merge_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much merged per-file profiles deviate from exact profiles."""
    return profiles.measure_merge_drift(inputs.events(spark, data_dir))


def user_category_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each user's events in each top-level category."""
    return customers.category_shares(inputs.events(spark, data_dir))


def user_activity_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's recency and activity span in calendar months."""
    return customers.activity_calendar(inputs.events(spark, data_dir))


def split_returning_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag users as returning if they appear in more than one source file."""
    return customers.returning_users(inputs.events(spark, data_dir))


def monthly_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention for each monthly cohort of new users."""
    return customers.monthly_retention(inputs.events(spark, data_dir))


def buyer_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each buyer's recency, frequency and monetary value (RFM) from 1 to 5."""
    return customers.rfm_scores(inputs.load_purchases(spark, data_dir))


def session_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one profile per session."""
    events = inputs.events(
        spark, data_dir, keep=["user_session", "event_type", "event_at"]
    )
    return customers.session_profiles(events)


def category_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the view-to-purchase conversion rate of users in each category."""
    return customers.category_conversion(
        inputs.events(spark, data_dir, keep=["event_type"])
    )
