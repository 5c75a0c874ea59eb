"""Principal component analysis (PCA) for plotting users in two dimensions.

Spark aggregates the covariance matrix, which has one row and column per feature, and NumPy decomposes it.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from shoptrail.functions import named
from shoptrail.functions.numbers import is_finite
from shoptrail.functions.vectors import difference, dot, length, point
from shoptrail.operators.quantiles import summarise_groups
from shoptrail.operators.shaping import unpivot_features
from shoptrail.schemas import FEATURES, Z_SCORE_COLUMNS
from shoptrail.sources.scratch import materialize
from shoptrail.sources.tables import create_local_table

MAP_AXES = 2

_EXPLAINED_VARIANCE_SCHEMA = {
    "component": "int",
    "variance": "double",
    "variance_share": "double",
    "main_feature": "string",
    "main_loading": "double",
}


def _dominant_loading_index(axis: np.ndarray) -> int:
    """Return the index of the largest absolute loading, taking the first if tied within floating-point tolerance."""
    return int(np.argmax(np.abs(axis) >= np.abs(axis).max() - 1e-12))


@dataclass(frozen=True)
class PrincipalComponents:
    """All principal axes of a set of columns, by descending variance, each with a positive dominant loading."""

    columns: Sequence[str]
    mean: np.ndarray
    axes: np.ndarray
    variances: np.ndarray

    def coordinates(self) -> list[str]:
        """Return SQL expressions that project a row onto each principal axis."""
        centred = difference(self.columns, point(self.mean))
        return [dot(centred, point(axis)) for axis in self.axes]

    def explained_variance(
        self, spark: SparkSession, count: int = MAP_AXES
    ) -> DataFrame:
        """Return the top components' variance, variance ratio and dominant feature; empty if total variance is zero."""
        total_variance = self.variances.sum()
        rows = []
        for i in range(min(count, len(self.axes)) if total_variance else 0):
            axis, variance = self.axes[i], self.variances[i]
            dominant_idx = _dominant_loading_index(axis)
            rows.append(
                (
                    i + 1,
                    variance,
                    variance / total_variance,
                    self.columns[dominant_idx],
                    axis[dominant_idx],
                )
            )
        return create_local_table(spark, rows, _EXPLAINED_VARIANCE_SCHEMA)


def fit_pca(df: DataFrame, columns: Sequence[str]) -> PrincipalComponents:
    """Fit PCA in two scans. The columns are centred but not scaled, and must have no missing values."""
    num_features = len(columns)
    summaries = summarise_groups(unpivot_features(df, columns))
    column_stats = [summaries[(column,)] for column in columns] if summaries else []
    mean = np.array(
        [min(max(stats.mean, stats.low), stats.high) for stats in column_stats]
        or [0.0] * num_features
    )

    covariance = np.zeros((num_features, num_features))
    if column_stats and column_stats[0].count > 1:
        centred = difference(columns, point(mean))
        lower_triangle = np.tril_indices(num_features)
        sums = df.selectExpr(
            *(f"sum({centred[i]} * {centred[j]})" for i, j in zip(*lower_triangle))
        ).first()
        covariance[lower_triangle] = np.array(sums) / (column_stats[0].count - 1)

    eigenvalues, eigenvectors = np.linalg.eigh(covariance, UPLO="L")
    axes = np.array(
        [
            axis * np.sign(axis[_dominant_loading_index(axis)])
            for axis in eigenvectors.T[::-1]
        ]
    )
    return PrincipalComponents(columns, mean, axes, np.maximum(eigenvalues[::-1], 0))


def segment_map(
    members: DataFrame, features: Sequence[str] = FEATURES
) -> tuple[DataFrame, PrincipalComponents]:
    """Fit PCA on two or more raw features and return each member's 2D projection along with the components.

    Missing and non-finite values are imputed as 0. Features are not scaled, so the one with the largest scale dominates.
    """
    impute_exprs = {
        feature: f"IF({is_finite(feature)}, {feature}, 0)" for feature in features
    }
    imputed = materialize(members.select("user_id", "segment", *named(**impute_exprs)))
    components = fit_pca(imputed, features)
    pc1, pc2, *_ = components.coordinates()
    display_columns = [
        feature for feature in ("frequency", "total_spend") if feature in features
    ]
    return (
        imputed.select(
            "user_id", "segment", *named(pc1=pc1, pc2=pc2), *display_columns
        ),
        components,
    )


def standardized_map(vectors: DataFrame) -> DataFrame:
    """Project each vector onto the first two principal components and compute the norm of its residual."""
    pc1, pc2, *remaining = fit_pca(vectors, Z_SCORE_COLUMNS).coordinates()
    residual_exprs = {
        f"pc{number}": expr for number, expr in enumerate(remaining, MAP_AXES + 1)
    }
    projected = vectors.select("user_id", *named(pc1=pc1, pc2=pc2, **residual_exprs))
    return projected.select(
        "user_id", "pc1", "pc2", *named(residual=length(list(residual_exprs)))
    )
