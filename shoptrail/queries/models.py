"""Models fitted on the stored profiles: k-means segmentation, a segment classifier and PCA."""

from pyspark.sql import DataFrame, SparkSession

from shoptrail.operators import kmeans, pca
from shoptrail.plans import segmentation
from shoptrail.plans.workspace import Workspace
from shoptrail.queries import inputs


def kmeans_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster all users into five segments and return each user's saved label and distance to the cluster centre."""
    output_tables = segmentation.segment_everyone(
        inputs.profiles(spark, data_dir), Workspace.temporary(spark, "segments")
    )
    return output_tables.read("labels").select("user_id", "segment", "distance")


def kmeans_from_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run k-means on all users until convergence, starting from the saved centres."""
    return kmeans.refine_centres(
        inputs.vectors(spark, data_dir), inputs.centres(spark, data_dir)
    )


def segment_count_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the clustering error for k from 2 to 8 to evaluate the choice of five segments."""
    return kmeans.sweep_k(inputs.vectors(spark, data_dir))


def extend_segment_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier on labelled users, report its holdout accuracy, and predict every user's segment."""
    workspace = Workspace.temporary(spark, "labels")
    return segmentation.extend_labels(
        inputs.vectors(spark, data_dir), inputs.labels(spark, data_dir), workspace
    )


def pca_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the unscaled features of labelled users onto two principal components."""
    projection, _ = pca.segment_map(inputs.members(spark, data_dir))
    return projection


def pca_explained_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the explained variance and dominant feature of each component in :func:`pca_projection`."""
    _, components = pca.segment_map(inputs.members(spark, data_dir))
    return components.explained_variance(spark)


def pca_standardized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the PCA projection of all users, using z-scores so that no feature dominates due to its scale."""
    return pca.standardized_map(inputs.vectors(spark, data_dir))
