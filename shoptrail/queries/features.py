"""Queries for analysing stored profiles and preprocessing them into feature vectors."""

from pyspark.sql import DataFrame, SparkSession

from shoptrail.operators import distributions, profiles, scaling
from shoptrail.queries import inputs


def describe_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics and missing-value counts for each numeric profile column."""
    return distributions.describe(inputs.profiles(spark, data_dir))


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure feature drift between the stored season and the season in the event log."""
    current_profiles = profiles.user_profiles(inputs.events(spark, data_dir))
    return distributions.feature_drift(
        inputs.profiles(spark, data_dir), current_profiles
    )


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing values in the eight model features with exact medians."""
    return scaling.impute_median(inputs.profiles(spark, data_dir))


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's z-scores for the eight model features."""
    return inputs.vectors(spark, data_dir)


def unit_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each user's feature vector to unit length."""
    return scaling.unit_vectors(inputs.vectors(spark, data_dir))


def sample_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of 2,048 users."""
    return scaling.sample_users(inputs.profiles(spark, data_dir).select("user_id"))
