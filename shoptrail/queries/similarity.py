"""User and product similarity queries, and similarity-based recommendations."""

from pyspark.sql import DataFrame, SparkSession

from shoptrail import defaults
from shoptrail.operators import (
    lookalikes,
    neighbours,
    recommendations,
    related,
    scaling,
    similarity,
)
from shoptrail.queries import inputs

# Start of the backtest's holdout period (inclusive, UTC).
BACKTEST_START = "TIMESTAMP_NTZ '2020-03-01 00:00:00'"


def similarity_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cosine similarity of every ordered pair of sampled users."""
    sample = scaling.sample_vectors(inputs.profiles(spark, data_dir))
    return similarity.similarity_matrix(sample).select("user_a", "user_b", "similarity")


def similarity_block(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top-left 100 by 100 block of the similarity matrix, for a heat map."""
    sample = scaling.sample_vectors(inputs.profiles(spark, data_dir))
    return similarity.similarity_matrix(sample, defaults.HEAT_MAP_SIZE)


def similar_users_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each user's 10 exact nearest neighbours by cosine similarity."""
    return neighbours.nearest_neighbours(inputs.vectors(spark, data_dir))


def approx_similar_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each user's 10 approximate nearest neighbours by probing a limited number of nearby regions."""
    return neighbours.nearest_neighbours(
        inputs.vectors(spark, data_dir), probes=neighbours.APPROXIMATE_PROBES
    )


def similar_user_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all user pairs with a cosine similarity of at least 0.999."""
    return similarity.similar_pairs(inputs.vectors(spark, data_dir))


def lookalike_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group users into lookalike audiences, the connected components of the :func:`similar_user_pairs` graph."""
    return lookalikes.lookalike_groups(inputs.vectors(spark, data_dir))


def neighbour_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend up to five products per user based on the purchases of their 10 nearest neighbours."""
    neighbour_lists = neighbours.neighbour_lists(inputs.vectors(spark, data_dir))
    return recommendations.recommend(
        neighbour_lists, inputs.load_purchases(spark, data_dir)
    )


def recommendation_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest neighbour recommendations against a popularity baseline on purchases from March 2020 onwards."""
    neighbour_lists = neighbours.neighbour_lists(inputs.vectors(spark, data_dir))
    purchases = inputs.load_purchases(spark, data_dir)
    history = purchases.where(f"event_at < {BACKTEST_START}")
    holdout = purchases.where(f"event_at >= {BACKTEST_START}")
    return recommendations.backtest(neighbour_lists, history, holdout)


def related_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each product's top 10 related products by session co-occurrence, which requires no user profile."""
    return related.related_products(
        inputs.events(spark, data_dir, keep=["user_session"])
    )
