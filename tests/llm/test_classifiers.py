"""Tests for the quality and toxicity classifiers: formulas, held-out accuracy and edge cases."""

import numpy as np
import pyarrow as pa
from pyspark.sql.functions import expr

from shoptrail.llm import logistic, quality, queries, toxicity
from shoptrail.sources.tables import create_local_table
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text
from tests.support import get_data_folder, rows


def labels(spark, label_col, label_rows):
    return create_local_table(spark, label_rows, {"doc_id": "bigint", label_col: "int"})


def test_quality_scores_match_reference_formula(spark):
    texts = [generate_text(i, 20 + i) + "!" * (i % 5) * (i % 2) for i in range(120)]
    class_labels = np.arange(120) % 2
    ignored_labels = [(None, 1), (9001, None), (9002, 7), (9004, 0), (9004, 1), (0, 0)]
    docs_df = documents(spark, [*enumerate(texts), *EDGE_CASE_ROWS])
    labels_df = labels(spark, "quality", [*enumerate(class_labels), *ignored_labels])
    model = quality.fit_quality_model(docs_df, labels_df, pooling=0.3, shrinkage=0.2)

    features = quality.text_statistics(pa.array(texts))
    log_densities = []
    covariances = [
        np.cov(features[class_labels == label].T, bias=True) for label in (0, 1)
    ]
    for label in (0, 1):
        blended_cov = 0.7 * covariances[label] + 0.3 * np.mean(covariances, axis=0)
        shrunk_cov = 0.8 * blended_cov + np.diag(
            0.2 * np.diag(blended_cov) + quality.VARIANCE_FLOOR
        )
        centred = features - features[class_labels == label].mean(axis=0)
        mahalanobis = (centred @ np.linalg.inv(shrunk_cov) * centred).sum(axis=1)
        log_densities.append(-0.5 * (mahalanobis + np.linalg.slogdet(shrunk_cov)[1]))
    scores = rows(docs_df.select("doc_id", model.score()))
    expected = 1 / (1 + np.exp(log_densities[0] - log_densities[1]))
    np.testing.assert_allclose(
        [score for doc_id, score in scores if doc_id in range(120)], expected, atol=1e-7
    )
    assert len(scores) == 120 + len(EDGE_CASE_ROWS) and all(
        0 <= score <= 1 for _, score in scores
    )


def test_quality_falls_back_to_priors_when_a_class_is_missing(spark):
    docs_df = documents(spark, EDGE_CASE_ROWS)
    for label_rows, expected in ([], 0.5), ([(9004, 1), (9005, 1)], 0.75):
        model = quality.fit_quality_model(docs_df, labels(spark, "quality", label_rows))
        np.testing.assert_allclose(rows(docs_df.select(model.score())), expected)


def test_quality_is_accurate_on_held_out_documents(spark, generated):
    scored_df = queries.quality_scores(spark, generated).where("held_out")
    grouped_by_label = scored_df.join(
        queries.table(spark, generated, "labels"), "doc_id"
    ).groupBy("quality")
    accuracy = dict(rows(grouped_by_label.agg(expr("avg(int(predicted = quality))"))))
    assert accuracy[0] > 0.95 and accuracy[1] > 0.95


def to_sparse_rows(matrix: np.ndarray) -> logistic.SparseRows:
    return logistic.SparseRows(*np.nonzero(matrix), matrix[matrix != 0], matrix.shape)


def test_logistic_regression_converges_on_training_subset():
    rng = np.random.default_rng(0)
    features = rng.random((300, 12)) * (rng.random((300, 12)) < 0.3)
    target = (features[:, 0] + rng.random(300) > 0.9) * 1.0
    train_mask = np.arange(300) % 3 > 0
    weights = logistic.fit_logistic(to_sparse_rows(features), target, train_mask)
    design = np.column_stack([features, np.ones(300)])[train_mask]
    gradient = (
        design.T @ (1 / (1 + np.exp(-design @ weights)) - target[train_mask])
        + logistic.RIDGE * weights
    )
    assert np.abs(gradient).max() < 1e-3


def test_chain_weights_upstream_classifier_by_how_well_it_generalises():
    target = np.random.default_rng(0).integers(2, size=400) * 1.0
    folds = np.arange(400) % 4
    targets = np.column_stack([target, target])
    overfit_weight = toxicity.fit_links(
        to_sparse_rows(np.eye(400)), targets, folds, np.ones(400)
    )[1][-2]
    predictive_weight = toxicity.fit_links(
        to_sparse_rows(target[:, None]), targets, folds, np.ones(400)
    )[1][-2]
    assert predictive_weight > 3 and overfit_weight < 0.5


def test_chain_learns_labelled_categories_and_keeps_edge_case_rows(spark):
    # Synthetic toxic terms: "grumpf" represents a threat and "blärg" an insult.
    examples = [
        (
            n,
            generate_text(n, 40)
            + " Grumpf!" * (n % 5 == 0)
            + " “BLÄRG”" * (n % 7 == 0),
        )
        for n in range(300)
    ]
    train_labels = [
        (n, int(n % 5 == 0), int(n % 5 == 0 or n % 7 == 0)) for n in range(200)
    ]
    train_labels += [*train_labels[:9], (None, 1, 1), (9001, None, 1)]
    train_labels = create_local_table(
        spark, train_labels, {"doc_id": "bigint", "threat": "int", "toxic": "int"}
    )
    docs_df = documents(spark, [*examples, *EDGE_CASE_ROWS])
    chain = toxicity.fit_chain(
        docs_df,
        train_labels,
        toxicity.targets_from_labels("threat", "toxic"),
        max_examples=180,
    )
    assert rows(docs_df.where(chain.scores()["threat"] > 0.5), "doc_id") == [
        (n,) for n in range(0, 300, 5)
    ]
    clean_df = documents(
        spark,
        [*(row for row in examples if row[0] % 5 and row[0] % 7), *EDGE_CASE_ROWS],
    )
    assert rows(chain.drop_toxic(docs_df)) == rows(clean_df)


def test_chain_without_training_examples_drops_no_rows(spark):
    docs_df = documents(spark, EDGE_CASE_ROWS)
    chain = toxicity.fit_chain(
        docs_df, labels(spark, "toxic", []), toxicity.targets_from_seed_words()
    )
    assert chain.drop_toxic(docs_df).count() == len(EDGE_CASE_ROWS)


def test_toxicity_is_accurate_on_held_out_documents(spark):
    docs_df, labels_df = (
        queries.table(spark, get_data_folder("sf0.1"), name)
        for name in ("documents", "labels")
    )

    def score_held_out_fold(fold):
        fold_filter = f"crc32(string(doc_id)) % 3 = {fold}"
        chain = toxicity.fit_chain(
            docs_df,
            labels_df.where(f"NOT {fold_filter}"),
            toxicity.targets_from_seed_words(),
        )
        return docs_df.join(labels_df.where(fold_filter), "doc_id").withColumn(
            "score", chain.scores()["toxic"]
        )

    held_out_df = (
        score_held_out_fold(0)
        .union(score_held_out_fold(1))
        .union(score_held_out_fold(2))
    )
    flagged_rate = dict(
        rows(held_out_df.groupBy("toxic").agg(expr("avg(int(score > 0.5))")))
    )
    assert flagged_rate[0] < 0.005 and flagged_rate[1] > 0.93
