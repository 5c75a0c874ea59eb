"""Feature scaling for user profiles: median imputation, z-scores, L2 normalization and deterministic sampling."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from shoptrail import defaults
from shoptrail.functions import named
from shoptrail.functions.numbers import finite_or_null, double_literal
from shoptrail.functions.vectors import length
from shoptrail.operators.quantiles import ColumnStatistics, Summary
from shoptrail.operators.shaping import top_n
from shoptrail.schemas import FEATURES, UNIT_VECTOR_COLUMNS, Z_SCORE_COLUMNS
from shoptrail.session import run_concurrently
from shoptrail.sources.scratch import materialize

# Vectors with an L2 norm below this threshold are treated as zero vectors.
MIN_NORM = 1e-10


@dataclass(frozen=True)
class Scaler:
    """Per-feature imputation medians, with the mean and population standard deviation after imputation."""

    medians: Mapping[str, float]
    means: Mapping[str, float]
    deviations: Mapping[str, float]

    def _filled(self, feature: str) -> str:
        if feature not in self.medians:
            return f"double({feature})"
        return f"coalesce({finite_or_null(feature)}, {double_literal(self.medians[feature])})"

    def _z_score(self, feature: str) -> str:
        if not self.deviations[feature]:
            return "0D"
        return f"({self._filled(feature)} - {double_literal(self.means[feature])}) / {double_literal(self.deviations[feature])}"

    def fill(self, profiles: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """Return ``user_id``, the imputed features as doubles and the number of imputed values (``filled_count``)."""
        imputed_exprs = {feature: self._filled(feature) for feature in FEATURES}
        missing_count = " + ".join(
            f"int({finite_or_null(feature)} IS NULL)" for feature in FEATURES
        )
        return profiles.select(
            "user_id", *keep, *named(**imputed_exprs, filled_count=missing_count)
        )

    def transform(self, profiles: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """Return ``user_id`` and the z-scores of the imputed features. Constant features map to 0."""
        scores = {
            score: self._z_score(feature)
            for score, feature in zip(Z_SCORE_COLUMNS, FEATURES)
        }
        return profiles.select("user_id", *keep, *named(**scores))


def _compute_imputed_moments(summary: Summary, median: float) -> tuple[float, float]:
    """Compute the mean and population standard deviation after median imputation, without another scan."""
    if not summary.count:
        return median, 0.0
    if summary.low == summary.high:
        return summary.low, 0.0
    row_count = summary.count + summary.missing
    delta = median - summary.mean
    sum_squared_deviations = (
        summary.scatter + delta * delta * summary.count * summary.missing / row_count
    )
    return summary.mean + delta * summary.missing / row_count, math.sqrt(
        sum_squared_deviations / row_count
    )


def fit_scaler(profiles: DataFrame, *, for_new_profiles: bool = True) -> Scaler:
    """Fit a scaler on all profiles, treating null, NaN and infinite values as missing.

    A feature with no valid values is imputed with 0. ``for_new_profiles=False`` skips computing medians for
    features with no missing values, so the resulting scaler is only valid for these profiles.
    """
    statistics = ColumnStatistics(profiles, FEATURES)
    to_impute = [
        feature
        for feature, summary in statistics.summaries.items()
        if for_new_profiles or summary.missing
    ]
    medians = dict.fromkeys(to_impute, 0.0) | statistics.medians(to_impute)
    means, stddevs = {}, {}
    for feature, summary in statistics.summaries.items():
        means[feature], stddevs[feature] = _compute_imputed_moments(
            summary, medians.get(feature, 0.0)
        )
    return Scaler(medians, means, stddevs)


def impute_median(profiles: DataFrame) -> DataFrame:
    """Return each user's model features, with missing values replaced by the feature's exact median."""
    return fit_scaler(profiles, for_new_profiles=False).fill(profiles)


def standardize(profiles: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return each user's z-score vector, with imputation and scaling fitted on these profiles."""
    return fit_scaler(profiles, for_new_profiles=False).transform(profiles, keep)


def _l2_normalize(
    vectors: DataFrame, keep: Sequence[str], fallback_exprs: Sequence[str]
) -> DataFrame:
    unit_exprs = {
        unit: f"IF(vector_length < {double_literal(MIN_NORM)}, {fallback}, {score} / vector_length)"
        for unit, score, fallback in zip(
            UNIT_VECTOR_COLUMNS, Z_SCORE_COLUMNS, fallback_exprs
        )
    }
    return vectors.select("*", *named(vector_length=length(Z_SCORE_COLUMNS))).select(
        "user_id", *keep, *named(**unit_exprs)
    )


def unit_vectors(vectors: DataFrame) -> DataFrame:
    """Return each vector's L2 norm and normalized components. Near-zero vectors are left unchanged."""
    return _l2_normalize(vectors, ["vector_length"], Z_SCORE_COLUMNS)


def normalize_for_cosine(vectors: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """L2-normalize vectors so that dot products equal cosine similarities. Near-zero vectors become exactly zero."""
    return _l2_normalize(vectors, keep, ["0D"] * len(Z_SCORE_COLUMNS))


def sample_users(
    profiles: DataFrame, size: int = defaults.SAMPLE_SIZE, seed: int = defaults.SEED
) -> DataFrame:
    """Sample up to ``size`` users without replacement, numbered from 1 in ``sample_no``.

    Users are ranked by a hash of the seed and user id, so the sample is independent of row order and partitioning.
    """
    hashed_df = profiles.select("*", *named(lot=f"md5(concat('{seed}:', user_id))"))
    return top_n(hashed_df, size, ["lot", "user_id"], "sample_no").drop("lot")


def scale_sample(
    profiles: DataFrame, size: int = defaults.SAMPLE_SIZE, seed: int = defaults.SEED
) -> tuple[DataFrame, Scaler]:
    """Standardize the users selected by :func:`sample_users` and return their vectors and the scaler.

    Imputation medians come from all profiles, while means and standard deviations come from the sample.
    """
    population_scaler, sample = run_concurrently(
        profiles.sparkSession,
        lambda: fit_scaler(profiles),
        lambda: materialize(
            sample_users(profiles.selectExpr("user_id", *FEATURES), size, seed)
        ),
    )
    scaler = replace(
        fit_scaler(population_scaler.fill(sample), for_new_profiles=False),
        medians=population_scaler.medians,
    )
    return scaler.transform(sample, keep=["sample_no"]), scaler


def sample_vectors(
    profiles: DataFrame, size: int = defaults.SAMPLE_SIZE, seed: int = defaults.SEED
) -> DataFrame:
    """Return the vectors from :func:`scale_sample` without the scaler."""
    vectors, _ = scale_sample(profiles, size, seed)
    return vectors
