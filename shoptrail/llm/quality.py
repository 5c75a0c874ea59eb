"""Document quality classifier using regularised quadratic discriminant analysis on text features.

Each class is modelled as a Gaussian over log- and logit-transformed text statistics. Its covariance is shrunk towards
the pooled covariance and towards its diagonal (Friedman, "Regularized discriminant analysis", 1989), then factorised
once. The score is the sigmoid of the difference between the two prior-weighted log densities.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col

from shoptrail.llm import arrays, texts

# Character classes used for the ratio features. Non-ASCII characters are classified by their UTF-8 lead byte.
CHARACTER_CLASSES = {
    "upper": bytes(range(ord("A"), ord("Z") + 1)),
    "letter": bytes([*range(ord("a"), ord("z") + 1), *range(0xC0, 0x100)]),
    "digit": b"0123456789",
    "pause": b".,;:",
    "exclamation": b"!?",
    "symbol": b"\"#$%&'()*+-/<=>@[\\]^_`{|}~",
    "line_break": b"\n",
    "space": b" \t",
}

STATISTICS = (
    *(f"{char_class}_share" for char_class in CHARACTER_CLASSES),
    "short_word_share",
    "repeated_word_share",
    "repeated_phrase_share",
    "words",
    "word_length",
)

# Minimum variance on the log scale. Prevents a feature that was constant in training from dominating the score.
VARIANCE_FLOOR = 1e-3


def text_statistics(column: pa.Array) -> np.ndarray:
    """Compute the ``STATISTICS`` for each text: smoothed logits for the ratios and ``log1p`` for the last two."""
    data, offsets = texts.as_bytes(column)
    n_rows = len(column)
    byte_counts = np.bincount(
        np.repeat(np.arange(n_rows) << 8, np.diff(offsets)) + data,
        minlength=n_rows << 8,
    ).reshape(-1, 256)
    n_chars = np.diff(offsets) - byte_counts[:, 0x80:0xC0].sum(axis=1)

    words = texts.split_on_whitespace(column)
    n_words = np.diff(words.bounds)
    lengths = words.ends - words.starts
    row_ids = arrays.parent_indices(words.bounds)
    return np.column_stack(
        [
            *(
                _logit(byte_counts[:, list(chars)].sum(axis=1), n_chars)
                for chars in CHARACTER_CLASSES.values()
            ),
            _logit(np.bincount(row_ids, lengths <= 3, n_rows), n_words),
            _logit(_count_repeats(words.hashes, words.bounds), n_words),
            _logit(_count_repeats(*texts.hash_shingles(words, 4)), n_words),
            np.log1p(n_words),
            np.log1p(np.bincount(row_ids, lengths, n_rows) / np.maximum(n_words, 1)),
        ]
    )


def _logit(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    ratio = counts / np.maximum(totals, 1)
    return np.log((ratio + 0.02) / (1.02 - ratio))


def _count_repeats(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count the duplicate hashes within each text, excluding first occurrences."""
    row_bits = len(offsets).bit_length()
    keys = arrays.distinct(
        arrays.parent_indices(offsets).view(np.uint64) << (64 - row_bits)
        | hashes >> row_bits
    )
    return np.diff(offsets) - np.bincount(
        (keys >> (64 - row_bits)).view(np.int64), minlength=len(offsets) - 1
    )


@dataclass(frozen=True)
class ClassDensity:
    """Class-conditional Gaussian, stored with the inverse Cholesky factor of its covariance."""

    mean: np.ndarray
    inverse_factor: np.ndarray
    log_weight: float
    """Log prior minus half the log determinant of the covariance."""

    def log_density(self, features: np.ndarray) -> np.ndarray:
        """Return the prior-weighted log density, up to a constant shared by all classes."""
        whitened = (features - self.mean) @ self.inverse_factor.T
        return self.log_weight - 0.5 * np.square(whitened).sum(axis=1)


@dataclass(frozen=True)
class QualityModel:
    """Binary classifier holding the class densities for poor- and good-quality documents."""

    poor: ClassDensity
    good: ClassDensity

    def probability(self, features: np.ndarray) -> np.ndarray:
        """Return the probability of the good class for each feature row."""
        return np.exp(
            -np.logaddexp(
                0, self.poor.log_density(features) - self.good.log_density(features)
            )
        )

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability of the good class for a text column. Null and empty texts are also scored."""
        return texts.vector_column(
            lambda column: self.probability(text_statistics(column))[:, None], text
        )[0]


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    pooling: float = 0.1,
    shrinkage: float = 0.1,
) -> QualityModel:
    """Fit on all documents whose ``label_col`` in ``labels`` is 0 or 1. Only aggregated moments reach the driver.

    Null ids, null labels and ids with conflicting labels are ignored, and duplicate labels count once. A class with no
    examples reuses the other class's density, so scores depend only on the smoothed priors. With no training examples
    at all, every score is 0.5.
    """
    valid_labels = labels.select(
        "doc_id", col(label_col).cast("int").alias("label")
    ).where("label IN (0, 1)")
    doc_labels = (
        valid_labels.groupBy("doc_id")
        .agg(avg("label").alias("label"))
        .where("label IN (0, 1)")
    )
    features = texts.select_id_and_text(documents).where("doc_id IS NOT NULL")
    features = features.select(
        "doc_id", texts.vector_column(text_statistics, "text").alias("point")
    )
    batch_moments = texts.map_batches(
        features.join(doc_labels, "doc_id"), _compute_moments, "cell int, total double"
    )

    moments = np.zeros((2, len(STATISTICS) + 1, len(STATISTICS) + 1))
    for cell, total in batch_moments.groupBy("cell").sum("total").collect():
        moments.flat[cell] = total
    return model_from_moments(moments, pooling, shrinkage)


def _compute_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        features = batch["point"].flatten().to_numpy().reshape(-1, len(STATISTICS))
        augmented, labels = (
            np.column_stack([np.ones(len(features)), features]),
            batch["label"].to_numpy(),
        )
        totals = np.ravel(
            [
                augmented[labels == label].T @ augmented[labels == label]
                for label in (0, 1)
            ]
        )
        yield {"cell": np.arange(len(totals)), "total": totals}


def model_from_moments(
    moments: np.ndarray, pooling: float, shrinkage: float
) -> QualityModel:
    """Build a model from the per-class sums of outer products of ``(1, *statistics)``.

    ``pooling`` is the weight of the pooled covariance, and ``shrinkage`` is the weight of the diagonal.
    """
    counts = moments[:, 0, 0]
    class_moments = np.where(counts[:, None, None] > 0, moments, moments.sum(axis=0))
    class_moments = class_moments / np.maximum(class_moments[:, :1, :1], 1)
    means = class_moments[:, 0, 1:]
    covariances = class_moments[:, 1:, 1:] - means[:, :, None] * means[:, None, :]
    priors = (counts + 1) / (counts.sum() + 2)
    pooled = np.tensordot(priors, covariances, 1)

    densities = []
    for prior, mean, covariance in zip(priors, means, covariances):
        blended = (1 - pooling) * covariance + pooling * pooled
        factor = np.linalg.cholesky(
            (1 - shrinkage) * blended
            + np.diag(shrinkage * np.diag(blended) + VARIANCE_FLOOR)
        )
        densities.append(
            ClassDensity(
                mean,
                np.linalg.inv(factor),
                np.log(prior) - np.log(np.diag(factor)).sum(),
            )
        )
    return QualityModel(*densities)
