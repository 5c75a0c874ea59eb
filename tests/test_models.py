"""Tests for k-means, the classifier and PCA against NumPy reference implementations."""

import numpy as np
import pytest

from shoptrail.operators import classification, kmeans, pca, segments
from shoptrail.operators.centres import reassign
from shoptrail.queries import inputs, models
from shoptrail.schemas import FEATURES, LABEL_SCHEMA, Z_SCORE_COLUMNS
from shoptrail.sources.tables import create_local_table
from tests import brute_force
from tests.brute_force import to_user_matrix
from tests.support import profiles, rows, vectors


def collect_segment_labels(df):
    return to_user_matrix(df, ["segment"]).ravel()


def compute_reference_pca(points):
    centred = points - points.mean(axis=0)
    _, singular_values, axes = np.linalg.svd(centred, full_matrices=False)
    signs = np.sign(axes[np.arange(len(axes)), np.abs(axes).argmax(axis=1)])
    return centred, axes * signs[:, None], singular_values**2 / (len(points) - 1)


@pytest.mark.parametrize("move", [0, 1 / 1024, 1 / 16, 2])
def test_reassign_matches_brute_force_label_changes(move):
    # Use grid coordinates to produce many exact distance ties.
    rng = np.random.default_rng(0)
    points, old_centres = (rng.integers(-3, 4, (count, 3)) / 2 for count in (3000, 6))
    new_centres = old_centres + move * rng.integers(-1, 2, old_centres.shape)
    old_sq_distances, new_sq_distances = (
        np.square(points[:, None] - centres).sum(axis=2)
        for centres in (old_centres, new_centres)
    )
    labels, sq_distances, changed = reassign(points, new_centres, old_centres)
    np.testing.assert_array_equal(labels, new_sq_distances.argmin(axis=1))
    np.testing.assert_array_equal(sq_distances, new_sq_distances.min(axis=1))
    np.testing.assert_array_equal(
        changed, new_sq_distances.argmin(axis=1) != old_sq_distances.argmin(axis=1)
    )
    assert changed.any() == bool(move) and reassign(points, new_centres, None)[2].all()


def test_kmeans_quality_is_close_to_best_of_ten_runs(spark, data_dir):
    labels = collect_segment_labels(models.kmeans_segments(spark, data_dir))
    brute_force.assert_good_segments(
        to_user_matrix(inputs.vectors(spark, data_dir)), labels
    )


def test_kmeans_recovers_synthetic_clusters_including_singleton(spark):
    true_labels = np.repeat(np.arange(5), [3000, 1500, 400, 99, 1])
    points = np.diag([1.0, 2, 3, 5, 70])[true_labels] + np.random.default_rng(0).normal(
        0, 0.05, (5000, 5)
    )
    vectors_df = vectors(spark, points)
    assert (
        collect_segment_labels(kmeans.fit_segments(vectors_df)).tolist()
        == true_labels.tolist()
    )


def test_segments_do_not_depend_on_partitioning(spark, generated, monkeypatch):
    vectors_df = inputs.vectors(spark, generated)
    expected = collect_segment_labels(kmeans.fit_segments(vectors_df))
    monkeypatch.setattr(kmeans, "MAX_FETCHED_TASKS", 2)
    assert (
        collect_segment_labels(kmeans.fit_segments(vectors_df.repartition(5))).tolist()
        == expected.tolist()
    )


def test_one_segment_per_distinct_vector_when_fewer_than_k(spark):
    segments_df = kmeans.fit_segments(vectors(spark, [[1]] * 3 + [[2]] * 2 + [[3]]))
    assert rows(segments_df, "user_id", "segment", "distance") == [
        *zip(range(6), [0, 0, 0, 1, 1, 2], [0] * 6)
    ]


def test_kmeans_reinitializes_empty_clusters(spark, monkeypatch):
    monkeypatch.setattr(
        kmeans, "best_centres", lambda *_: np.outer([0, 100, 200], np.ones(8))
    )
    (model,) = kmeans.fit_models(vectors(spark, [[0], [1], [5], [9]]), [3]).values()
    assert sorted(model.users) == [1, 1, 2]


def test_segment_count_sweep_reports_correct_inertia(spark, data_dir):
    points = to_user_matrix(inputs.vectors(spark, data_dir))
    sweep_rows = np.array(rows(models.segment_count_sweep(spark, data_dir)))
    assert sweep_rows[:, :2].tolist() == [
        [k, segment] for k in range(2, 9) for segment in range(k)
    ]
    for k in range(2, 9):
        model_rows = sweep_rows[sweep_rows[:, 0] == k]
        sq_distances = brute_force.squared_distances(points, model_rows[:, 4:])
        assert (
            model_rows[:, 2].tolist()
            == np.bincount(sq_distances.argmin(axis=1)).tolist()
        )
        np.testing.assert_allclose(
            model_rows[:, 3],
            np.bincount(sq_distances.argmin(axis=1), sq_distances.min(axis=1)),
            atol=1e-9,
        )
        assert model_rows[:, 3].sum() <= 1.1 * brute_force.best_kmeans_error(points, k)


@pytest.mark.parametrize("limit", [2, 100])
def test_refine_centres_matches_lloyds_algorithm(spark, data_dir, limit):
    vectors_df = inputs.vectors(spark, data_dir)
    initial_centres = inputs.centres(spark, data_dir)
    points = to_user_matrix(vectors_df)
    centres, labels, iterations = brute_force.run_lloyd_kmeans(
        points, np.array(list(initial_centres.values())), limit
    )
    inertias = np.bincount(
        labels, ((points - centres[labels]) ** 2).sum(axis=1), len(initial_centres)
    )
    expected = np.column_stack(
        [
            list(initial_centres),
            np.bincount(labels, None, len(initial_centres)),
            inertias,
            [iterations] * 5,
            centres,
        ]
    )
    np.testing.assert_allclose(
        rows(kmeans.refine_centres(vectors_df, initial_centres, limit)),
        expected,
        rtol=1e-9,
        atol=1e-9,
    )


def test_assign_breaks_ties_by_lowest_centre_id(spark):
    centres = {7: [1.0] + [0.0] * 7, -2: [-1.0] + [0.0] * 7}
    assert rows(
        kmeans.assign(vectors(spark, [[0], [3]]), centres), "centre_id", "distance"
    ) == [(-2, 1), (7, 2)]


def test_held_out_accuracy_meets_nearest_centroid_baseline(spark, generated):
    predictions_df = models.extend_segment_labels(spark, generated)
    points = to_user_matrix(inputs.vectors(spark, generated))
    labels, role, predicted = to_user_matrix(
        predictions_df, ["given_segment", "role", "predicted_segment"]
    ).T
    is_train = role == "train"
    is_test = role == "test"
    assert is_test.sum() == round(0.2 * (is_train | is_test).sum())
    assert (is_train | is_test).sum() == inputs.members(spark, generated).count()
    assert set(predicted) == set(range(5))

    centres = np.array(
        [points[is_train & (labels == segment)].mean(axis=0) for segment in range(5)]
    )
    baseline = (
        brute_force.squared_distances(points[is_test], centres).argmin(axis=1)
        == labels[is_test]
    ).mean()
    accuracy = (predicted[is_test] == labels[is_test]).mean()
    assert accuracy == pytest.approx(classification.held_out_accuracy(predictions_df))
    assert accuracy >= baseline - 0.01


def test_classifier_learns_off_centre_decision_boundary_without_label_leakage(spark):
    points = np.random.default_rng(0).normal(size=(600, 2))
    vectors_df = vectors(spark, points)
    true_labels = np.where(points[:, 0] > 1.2, 3, 1)

    def predict(labels):
        predictions_df = classification.predict_segments(
            vectors_df, create_local_table(spark, enumerate(labels), LABEL_SCHEMA)
        )
        return to_user_matrix(
            predictions_df.selectExpr("*", "int(role = 'test') AS held"),
            ["held", "predicted_segment"],
        ).T

    held_out, predicted = predict(true_labels)
    assert (predicted == true_labels)[held_out == 1].mean() >= 0.97
    assert predict(np.where(held_out, 0, true_labels))[1].tolist() == predicted.tolist()


def test_pca_projection_and_explained_variance_match_numpy(spark, data_dir):
    members_df = inputs.members(spark, data_dir)
    points = np.nan_to_num(
        to_user_matrix(members_df, FEATURES).astype(float), posinf=0, neginf=0
    )
    centred, axes, variances = compute_reference_pca(points)

    projection = to_user_matrix(
        models.pca_projection(spark, data_dir),
        ["pc1", "pc2", "frequency", "total_spend"],
    )
    np.testing.assert_allclose(
        projection, np.c_[centred @ axes[:2].T, points[:, :2]], atol=1e-7
    )
    explained_variance = rows(models.pca_explained_variance(spark, data_dir))
    assert explained_variance == [
        pytest.approx(
            (
                component,
                variance,
                variance / variances.sum(),
                FEATURES[axis.argmax()],
                axis.max(),
            )
        )
        for component, axis, variance in zip([1, 2], axes, variances)
    ]


def test_standardized_pca_matches_numpy(spark, data_dir):
    centred, axes, _ = compute_reference_pca(
        to_user_matrix(inputs.vectors(spark, data_dir), Z_SCORE_COLUMNS)
    )
    projection = centred @ axes[:2].T
    expected = np.c_[
        projection, np.linalg.norm(centred - projection @ axes[:2], axis=1)
    ]
    actual = to_user_matrix(
        models.pca_standardized(spark, data_dir), ["pc1", "pc2", "residual"]
    )
    np.testing.assert_allclose(actual, expected, atol=1e-9)


@pytest.mark.parametrize("prices", [[0.1], [0.1] * 3])
def test_pca_returns_no_components_for_zero_variance(spark, prices):
    labels_df = create_local_table(
        spark, [(user_id, 0) for user_id in range(3)], LABEL_SCHEMA
    )
    projection_df, components = pca.segment_map(
        segments.label(profiles(spark, avg_price=prices), labels_df)
    )
    assert rows(projection_df, "pc1", "pc2") == [(0, 0)] * len(prices)
    assert rows(components.explained_variance(spark)) == []
