"""Tests for profile imputation, scaling and sampling."""

import hashlib
import math

import numpy as np

from shoptrail.operators import scaling
from tests.support import profiles, rows, vectors


def test_missing_values_are_imputed_with_interpolated_median_or_zero(spark):
    df = profiles(
        spark, frequency=[1, 2, 3, 10, None], avg_price=[math.nan, math.inf, 4, 6, 20]
    )
    imputed = rows(
        scaling.impute_median(df),
        "user_id",
        "frequency",
        "avg_price",
        "std_price",
        "filled_count",
    )
    assert imputed == [
        (0, 1, 6, 0, 7),
        (1, 2, 6, 0, 7),
        (2, 3, 4, 0, 6),
        (3, 10, 6, 0, 6),
        (4, 2.5, 20, 0, 7),
    ]


def test_z_scores_use_population_stddev_after_imputation(spark):
    df = profiles(spark, frequency=[1, 2, 9, None], avg_price=[0.1, 0.1, 0.1, None])
    z_scores = np.array(
        rows(scaling.standardize(df), "user_id", "z_frequency", "z_avg_price")
    )
    imputed = np.array([1, 2, 9, 2])
    np.testing.assert_allclose(
        z_scores[:, 1], (imputed - imputed.mean()) / imputed.std()
    )
    assert not z_scores[:, 2].any()


def test_scaler_imputes_columns_that_had_no_nulls_during_fit(spark):
    scaler = scaling.fit_scaler(profiles(spark, frequency=[1, 3]))
    assert rows(
        scaler.transform(profiles(spark, frequency=[None, 5])), "user_id", "z_frequency"
    ) == [(0, 0), (1, 3)]


def test_near_zero_vectors_are_not_scaled_to_unit_length(spark):
    df = vectors(spark, [[3, 4], [0, 0], [1e-11, 0]])
    columns = ["user_id", "u_frequency", "u_total_spend"]
    assert rows(scaling.unit_vectors(df), *columns) == [
        (0, 0.6, 0.8),
        (1, 0, 0),
        (2, 1e-11, 0),
    ]
    assert rows(scaling.normalize_for_cosine(df), *columns) == [
        (0, 0.6, 0.8),
        (1, 0, 0),
        (2, 0, 0),
    ]


def test_sample_depends_only_on_seed_and_user_ids(spark):
    users_df = spark.range(-50, 50).toDF("user_id")
    expected_ids = sorted(
        range(-50, 50), key=lambda user: hashlib.md5(f"7:{user}".encode()).hexdigest()
    )[:10]
    for df in (users_df, users_df.repartition(3)):
        assert rows(
            scaling.sample_users(df, 10, seed=7), "sample_no", "user_id"
        ) == list(enumerate(expected_ids, 1))
