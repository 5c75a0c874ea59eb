"""Train a segment classifier on labelled users and predict segments for the rest."""

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame

from shoptrail import defaults
from shoptrail.functions import named
from shoptrail.functions.numbers import double_literal
from shoptrail.functions.vectors import dot, point
from shoptrail.operators.quantiles import order_statistics, summarise_groups
from shoptrail.operators.segments import filter_valid_labels
from shoptrail.operators.shaping import unpivot_features
from shoptrail.schemas import Z_SCORE_COLUMNS
from shoptrail.sources.scratch import materialize

TEST_FRACTION = 0.2
MAX_ITERATIONS = 20
REGULARISATION = 1e-4


def split_train_test(
    vectors: DataFrame,
    labels: DataFrame,
    test_fraction: float,
    num_segments: int,
    seed: int,
) -> DataFrame:
    """Add each user's ``given_segment`` and ``role``, which is ``train``, ``test`` or ``unlabelled``.

    Labelled users are ranked by a hash of their id, and exactly the lowest ``test_fraction`` are held out.
    """
    split_key = (
        f"IF(segment IS NULL, NULL, double(shiftright(xxhash64(user_id, {seed}), 11)))"
    )
    users = materialize(
        vectors.join(
            filter_valid_labels(labels, num_segments), "user_id", "left"
        ).select("*", *named(lot=split_key))
    )
    hashes = unpivot_features(users.where("lot IS NOT NULL"), ["lot"])
    summaries = summarise_groups(hashes)
    ranks = {
        group: [min(round(stats.count * test_fraction), stats.count - 1)]
        for group, stats in summaries.items()
    }
    (cutoff,) = order_statistics(hashes, summaries, ranks).get(("lot",), [0.0])
    role = f"CASE WHEN lot IS NULL THEN 'unlabelled' WHEN lot < {double_literal(cutoff)} THEN 'test' ELSE 'train' END"
    return users.selectExpr(
        *vectors.columns, "segment AS given_segment", f"{role} AS role"
    )


def _argmax_expr(
    classes: list[int], weights: np.ndarray, intercepts: np.ndarray
) -> str:
    """Build a SQL expression for the class with the highest linear score, breaking ties by lowest class."""
    scores = ", ".join(
        f"named_struct('loss', -({dot(Z_SCORE_COLUMNS, point(row))} + {double_literal(intercept)}), 'segment', {segment})"
        for segment, row, intercept in zip(classes, weights, intercepts)
    )
    return f"array_min(array({scores})).segment"


def fit_classifier(train_df: DataFrame) -> str:
    """Return a SQL expression that predicts ``given_segment`` from the z-scores; always 0 without training rows.

    Fits multinomial logistic regression and a nearest-centroid classifier, which is a strong baseline for
    labels that came from k-means, and selects the one with the higher training accuracy.
    """
    means = train_df.groupBy("given_segment").avg(*Z_SCORE_COLUMNS).collect()
    classes = [row.given_segment for row in means]
    if len(classes) < 2:
        return str(classes[0] if classes else 0)

    centres = np.array(means)[:, 1:]
    model = LogisticRegression(
        labelCol="given_segment",
        family="multinomial",
        maxIter=MAX_ITERATIONS,
        regParam=REGULARISATION,
    ).fit(
        VectorAssembler(
            inputCols=list(Z_SCORE_COLUMNS), outputCol="features"
        ).transform(train_df)
    )
    candidates = [
        _argmax_expr(classes, 2 * centres, -(centres * centres).sum(axis=1)),
        _argmax_expr(
            classes,
            model.coefficientMatrix.toArray()[classes],
            model.interceptVector.toArray()[classes],
        ),
    ]
    correct_counts = train_df.selectExpr(
        *(f"count_if({expr} = given_segment)" for expr in candidates)
    ).first()
    return candidates[np.argmax(correct_counts)]


def predict_segments(
    vectors: DataFrame,
    labels: DataFrame,
    test_fraction: float = TEST_FRACTION,
    num_segments: int = defaults.NUM_SEGMENTS,
    seed: int = defaults.SEED,
) -> DataFrame:
    """Return each user's given segment, role and ``predicted_segment``. Held-out labels are never used in training."""
    users = split_train_test(vectors, labels, test_fraction, num_segments, seed)
    prediction = fit_classifier(users.where("role = 'train'"))
    return users.select(
        "user_id", "given_segment", "role", *named(predicted_segment=prediction)
    )


def held_out_accuracy(predictions: DataFrame) -> float | None:
    """Return the accuracy of :func:`predict_segments` on the test set, or None if it is empty."""
    return (
        predictions.where("role = 'test'")
        .selectExpr("avg(int(predicted_segment = given_segment))")
        .first()[0]
    )
