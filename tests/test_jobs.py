"""Tests for the profiling, segmentation and dashboard jobs and the pipeline runner."""

import json
from pathlib import Path

import numpy as np
import pytest

from shoptrail.cli import ANALYSES
from shoptrail.errors import MissingInputError, SchemaError
from shoptrail.operators import profiles, scaling, similarity
from shoptrail.operators.cleaning import clean_events
from shoptrail.plans import dashboard, ingest, profiling, runner, segmentation
from shoptrail.plans.report import SavedReport, build_sales_report, update_report
from shoptrail.queries import inputs, jobs, similarity_sql, users
from shoptrail.schemas import FEATURES
from shoptrail.sources import sizing
from tests import brute_force, support, two_months
from tests.brute_force import to_user_matrix
from tests.support import assert_same_rows, rows, run_sql
from tests.usage import collect_completed_stages


def make_failing_operator(operator):
    """Wrap an operator so that it fails lazily, when its result is written."""
    return lambda *args: operator(*args).where(
        "assert_true(rand() < 0, 'stopped') IS NULL"
    )


def test_interrupted_run_resumes_without_source_files(
    spark, tmp_path, workspace, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(Exception, match="stopped"):
        patch.setattr(
            profiles,
            "merged_file_profiles",
            make_failing_operator(profiles.merged_file_profiles),
        )
        runner.run(spark, workspace, runner.Settings(two_months.write(tmp_path / "in")))
    assert not Path(workspace.segmentation).exists()
    with pytest.raises(MissingInputError, match="profiles"):
        runner.run(spark, workspace, phases=["segment"])
    views = dashboard.refresh_dashboard(spark, workspace)
    assert list(views) == ["global_kpis", "top_brands", "hourly_stats", "monthly_stats"]

    update_report(spark, workspace.report, {"owner": "analytics", "profiled_users": -1})
    assert runner.get_pending_phases(spark, workspace) == ["profile", "segment"]
    runner.run(
        spark, workspace, runner.Settings(sample_size=10), ["segment", "profile"]
    )
    with pytest.raises(MissingInputError):
        runner.run(spark, workspace, runner.Settings(str(tmp_path / "mistyped")))
    assert runner.get_pending_phases(spark, workspace) == []
    report = json.loads(Path(workspace.report).read_text())
    expected = {
        "owner": "analytics",
        "total_events": 6,
        "profiled_users": 3,
        "segmented_users": 3,
        "segment_sizes": [1, 1, 1, 0, 0],
        "similarity_shape": [3, 3],
        "feature_names": list(FEATURES),
    }
    assert {key: report[key] for key in expected} == expected
    assert report.keys() >= {
        "revenue_by_brand",
        "ingest_seconds",
        "profile_seconds",
        "segment_seconds",
    }
    assert rows(profiling.load_profiles(spark, workspace), "user_id", "avg_price")[
        0
    ] == (1, 137.5)
    assert (
        dashboard.refresh_dashboard(spark, workspace).keys()
        == dashboard.CONTROL_COLUMNS.keys()
    )


def test_run_raises_on_unknown_phase_or_missing_input(spark, workspace):
    with pytest.raises(ValueError, match="Unknown phase 'paint'"):
        runner.run(spark, workspace, phases=["paint"])
    for phase, missing_input in {
        "ingest": "input folder",
        "profile": "clean_events",
        "segment": "profiles",
    }.items():
        with pytest.raises(MissingInputError, match=missing_input):
            runner.run(spark, workspace, phases=[phase])


def test_sample_segmentation_saves_consistent_tables(spark, generated, workspace):
    result = segmentation.segment_sample(inputs.profiles(spark, generated), workspace)
    labels_df = result.read("labels")
    assert rows(labels_df, "user_id") == rows(
        ANALYSES["sample_users"](spark, generated), "user_id"
    )
    assert_same_rows(
        result.read("similarity"), run_sql(similarity_sql.SIMILARITY_MATRIX, generated)
    )
    assert_same_rows(
        jobs.segmentation_job(spark, generated), labels_df.drop("distance")
    )

    scored_df = (
        result.model()
        .score(inputs.profiles(spark, generated))
        .join(labels_df, "user_id", "left_semi")
    )
    assert rows(scored_df) == rows(labels_df, "user_id", "segment", "distance")

    points = to_user_matrix(labels_df)
    segments = to_user_matrix(labels_df, ["segment"]).ravel()
    np.testing.assert_allclose(
        [points.mean(axis=0), points.std(axis=0)], [[0] * 8, [1] * 8], atol=1e-9
    )
    brute_force.assert_good_segments(points, segments)
    assert result.summary()["segment_sizes"] == np.bincount(segments).tolist()
    for segment, feature, *stats in rows(result.read("statistics")):
        values = points[segments == segment, FEATURES.index(feature)]
        assert stats == pytest.approx(
            [len(values), values.mean(), values.std(), values.min(), values.max()]
        )


def test_segmentation_is_fully_overwritten_or_unreadable(spark, workspace, monkeypatch):
    profiles_df = support.profiles(spark, frequency=range(20))
    result = segmentation.segment_sample(profiles_df, workspace, sample_size=6, count=2)
    assert [result.read(name).count() for name in segmentation.TABLE_SCHEMAS] == [
        6,
        16,
        36,
    ]

    segmentation.segment_everyone(profiles_df, workspace, count=3)
    assert result.read("labels").count() == 20
    with pytest.raises(MissingInputError, match="no similarity table"):
        result.read("similarity")
    assert spark.read.parquet(f"{workspace.segmentation}/similarity").isEmpty()
    with pytest.raises(SchemaError, match="peak_hour"):
        segmentation.segment_sample(profiles_df.drop("peak_hour"), workspace)

    monkeypatch.setattr(
        similarity,
        "similarity_matrix",
        make_failing_operator(similarity.similarity_matrix),
    )
    with pytest.raises(Exception, match="stopped"):
        segmentation.segment_sample(profiles_df, workspace)
    with pytest.raises(MissingInputError, match="no complete segmentation"):
        result.read("labels")


def test_segmentation_from_events_covers_all_users_and_passes_quality_checks(
    spark, data_dir
):
    features_df = users.user_features(spark, data_dir)
    segmented_df = jobs.segment_all_users_from_events(spark, data_dir)
    assert_same_rows(
        segmented_df.drop("segment"),
        features_df.select("user_id", "frequency", "total_spend"),
    )
    brute_force.assert_good_segments(
        to_user_matrix(scaling.standardize(features_df)),
        to_user_matrix(segmented_df, ["segment"]).ravel(),
    )


def test_add_season_is_atomic_and_idempotent(spark, workspace):
    store = profiling.ProfileStore(spark, workspace.profile_store)
    spring_df = support.profiles(spark, frequency=[1])
    autumn_df = support.profiles(spark, frequency=[10, 20])
    assert store.add_season("spring", spring_df)
    with pytest.raises(Exception, match="stopped"):
        store.add_season(
            "autumn", make_failing_operator(lambda: autumn_df.repartition(2))()
        )
    assert (store.seasons(), rows(store.read(), "user_id", "frequency")) == (
        ["spring"],
        [(0, 1)],
    )

    assert [store.add_season("autumn", autumn_df) for _ in range(2)] == [True, False]
    assert rows(store.read(), "user_id", "action", "frequency") == [
        (0, "update", 11),
        (1, "insert", 20),
    ]


def test_load_audience_reads_only_requested_partition(spark, odd, workspace):
    segmentation.export_audiences(
        inputs.profiles(spark, odd), inputs.labels(spark, odd), workspace
    )
    # Add a deliberately corrupt file to another segment's partition so that any read of it fails.
    Path(workspace.audiences, "segment=0", "corrupt.parquet").write_text("not Parquet")
    assert rows(
        segmentation.load_audience(spark, workspace, 4), "user_id", "segment_name"
    ) == [(170, "Seg 4")]


def test_dashboard_views_match_corresponding_analyses(spark, odd, workspace):
    update_report(
        spark, workspace.report, build_sales_report(inputs.events(spark, odd))
    )
    report = SavedReport(spark, workspace.report)
    views = dashboard.save_views(
        spark,
        workspace,
        report=report,
        profiles=inputs.profiles(spark, odd),
        labels=inputs.labels(spark, odd),
    )
    control_rows = rows(jobs.dashboard_job(spark, odd))
    assert [name for name, _, _ in control_rows] == sorted(dashboard.CONTROL_COLUMNS)
    for name, row_count, control_total in control_rows:
        assert_same_rows(views[name], ANALYSES[name](spark, odd))
        values = [
            abs(value or 0)
            for (value,) in rows(views[name], dashboard.CONTROL_COLUMNS[name])
        ]
        assert (row_count, control_total) == pytest.approx((len(values), sum(values)))


def test_segment_filter_applies_to_views_but_not_pca_fit(spark, odd, workspace):
    view_inputs = {
        "report": None,
        "profiles": inputs.profiles(spark, odd),
        "labels": inputs.labels(spark, odd),
    }
    views = dashboard.save_views(
        spark, workspace, **view_inputs, segment=1, feature="peak_hour"
    )
    assert "global_kpis" not in views
    for name in ("pca_projection", "segment_box_stats", "segment_summary"):
        assert_same_rows(views[name], ANALYSES[name](spark, odd).where("segment = 1"))
    assert views["segment_radar"].count() == 5

    hours = [
        hour
        for (hour,) in rows(
            inputs.members(spark, odd).where("segment = 1").select("peak_hour").dropna()
        )
    ]
    bins = rows(views["segment_histogram"], "bin_low", "bin_high", "users")
    assert (bins[0][0], bins[-1][1], sum(count for _, _, count in bins)) == (
        min(hours),
        max(hours),
        len(hours),
    )
    for invalid_option in ({"segment": 5}, {"feature": "shoe_size"}):
        with pytest.raises(ValueError, match="must be"):
            dashboard.save_views(spark, workspace, **view_inputs, **invalid_option)


def test_dashboard_builds_views_supported_by_available_features(spark, odd, workspace):
    profiles_df = inputs.profiles(spark, odd)
    labels_df = inputs.labels(spark, odd)
    views = dashboard.save_views(
        spark,
        workspace,
        report=None,
        profiles=profiles_df["user_id", "peak_hour"],
        labels=labels_df,
    )
    assert sorted(views) == ["segment_box_stats", "segment_summary"]
    assert_same_rows(
        views["segment_summary"],
        ANALYSES["segment_summary"](spark, odd).where("feature = 'peak_hour'"),
    )

    dashboard.save_model_views(workspace, profiles_df, labels_df)
    two_features_df = profiles_df["peak_hour", "user_id", "frequency"]
    views = dashboard.save_views(
        spark, workspace, report=None, profiles=two_features_df, labels=labels_df
    )
    assert_same_rows(views["segment_radar"], ANALYSES["segment_radar"](spark, odd))
    points = rows(inputs.members(spark, odd).fillna(0), "frequency", "peak_hour")
    variances = np.ravel(rows(views["pca_explained_variance"], "variance"))
    np.testing.assert_allclose(
        variances, np.linalg.eigvalsh(np.cov(np.transpose(points)))
    )


def test_extend_labels_saves_held_out_accuracy(spark, odd, workspace):
    predictions_df = segmentation.extend_labels(
        inputs.vectors(spark, odd), inputs.labels(spark, odd), workspace
    )
    is_correct = [
        label == predicted
        for label, predicted in rows(
            predictions_df.where("role = 'test'"), "given_segment", "predicted_segment"
        )
    ]
    assert json.loads(Path(workspace.report).read_text()) == {
        "held_out_accuracy": pytest.approx(np.mean(is_correct))
    }


def test_profile_refresh_excludes_deleted_events(spark, workspace):
    def make_clean_events(*records):
        overrides = [
            dict(zip(("file_idx", "user_id", "price"), record)) for record in records
        ]
        return clean_events(support.make_raw_events(spark, overrides))

    store = profiling.RefreshableProfiles(spark, workspace)
    store.build(
        make_clean_events(
            (0, 1, 10.0), (0, 2, 10.0), (1, 2, 900.0), (1, 3, 5.0), (2, 4, 5.0)
        )
    )
    actions_df = store.refresh(make_clean_events((2, 4, 6.0), (2, 5, 7.0)), [1, 2])
    assert rows(actions_df) == [
        (2, "update"),
        (3, "delete"),
        (4, "update"),
        (5, "insert"),
    ]
    refreshed_rows = rows(store.read())
    assert rows(store.read(), "user_id", "frequency", "max_price") == [
        (1, 1, 10),
        (2, 1, 10),
        (4, 1, 6),
        (5, 1, 7),
    ]
    store.refresh(make_clean_events((2, 4, 6.0), (2, 5, 7.0)), [1, 2])
    assert rows(store.read()) == refreshed_rows


def test_profiling_shuffle_parallelism_scales_with_input_size(
    spark, workspace, odd, monkeypatch, settings
):
    settings("spark.sql.adaptive.coalescePartitions.minPartitionSize", 1)
    ingest.save_clean_events(inputs.table(spark, odd, "shop_events"), workspace)
    monkeypatch.setattr(sizing, "TASK_BYTES", 4096)
    monkeypatch.setattr(sizing, "ROW_GROUP_BYTES", 1024)
    stages = collect_completed_stages(
        spark, lambda: profiling.profile(spark, workspace)
    )
    assert (
        max(stage.numCompleteTasks() for stage in stages if stage.shuffleReadRecords())
        > 8
    )
