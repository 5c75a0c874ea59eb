"""Test that streaming jobs match their batch equivalents regardless of batching, arrival order and failures."""

import os
from functools import partial

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException

from shoptrail.errors import InputError
from shoptrail.operators import scaling
from shoptrail.operators.model import SegmentModel
from shoptrail.operators.profiles import user_profiles
from shoptrail.queries import events_sql, inputs, sales_sql, segments_sql, users_sql
from shoptrail.schemas import FEATURES, PROFILE_SCHEMA, RAW_EVENT_SCHEMA
from shoptrail.sources import sizing
from shoptrail.sources.versions import CommitLog, VersionedTable
from shoptrail.streaming import events, segments, state
from tests import brute_force, odd_tables
from tests.support import (
    HEADER,
    assert_same_rows,
    make_csv_line,
    make_profile_records,
    rows,
    run_sql,
    write_lines,
    write_parquet,
)
from tests.usage import collect_completed_stages

IDENTITY_SCALER = scaling.Scaler(
    *(dict.fromkeys(FEATURES, value) for value in (0.0, 0.0, 1.0))
)


class StreamingJobHarness:
    """Writes input files for a streaming job and creates a new job instance for each run."""

    def __init__(self, spark, folder, make_job):
        self.folder = folder / "inbox"
        self.make_job = partial(make_job, spark, str(folder / "output"))
        self.delivered = 0

    def deliver(self, records, schema=PROFILE_SCHEMA):
        self.delivered += 1
        path = self.folder / f"{self.delivered}.parquet"
        write_parquet(path, records, schema)
        os.utime(path, (0, path.stat().st_mtime + self.delivered))

    def catch_up(self):
        job = self.make_job()
        job.start(str(self.folder), maxFilesPerTrigger=1).awaitTermination()
        return job

    def crash_after_saving(self, monkeypatch):
        """Fail after a batch's first commit but before Spark checkpoints it, so the batch is replayed on restart."""
        original_publish = CommitLog.publish

        def publish_and_fail(commit_log, **content):
            original_publish(commit_log, **content)
            raise RuntimeError("stopped")

        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="stopped"
        ):
            patch.setattr(CommitLog, "publish", publish_and_fail)
            self.catch_up()


@pytest.fixture(scope="module")
def deliveries():
    """Split the edge-case events into three batches, latest first, plus one batch with only invalid events."""
    sorted_events = sorted(
        odd_tables.build()["shop_events"], key=lambda event: -event["event_seq"]
    )
    with_user_id = [event for event in sorted_events if event["user_id"] is not None]
    return [
        with_user_id[:300],
        with_user_id[300:700],
        [event for event in sorted_events if event["user_id"] is None],
        with_user_id[700:],
    ]


@pytest.mark.parametrize("name", ["sales", "kpis", "profiles", "segment sales"])
def test_event_jobs_count_each_row_exactly_once(
    spark, tmp_path, odd, deliveries, monkeypatch, name
):
    make_job, reference_sql = {
        "sales": (events.SalesMetricsJob, sales_sql.SALES_METRICS_ALL_GROUPINGS),
        "kpis": (events.GlobalKpisJob, sales_sql.GLOBAL_KPIS),
        "profiles": (events.UserProfilesJob, users_sql.USER_FEATURES),
        "segment sales": (
            partial(events.SegmentSalesJob, labels=inputs.labels(spark, odd)),
            f"SELECT *, revenue / events AS mean_price FROM ({segments_sql.SEGMENT_MONTHLY_SALES})",
        ),
    }[name]
    harness = StreamingJobHarness(spark, tmp_path, make_job)
    harness.deliver(deliveries[0], RAW_EVENT_SCHEMA)
    assert rows(harness.catch_up().result())
    for records in deliveries[1:]:
        harness.deliver(records, RAW_EVENT_SCHEMA)
    harness.crash_after_saving(monkeypatch)
    assert_same_rows(harness.catch_up().result(), run_sql(reference_sql, odd))


def test_job_processes_new_csv_files_and_resumes_after_stop(spark, tmp_path):
    def write_csv_event(event_seq):
        write_lines(
            tmp_path / "draft",
            f"event_seq,file_idx,{HEADER}",
            f"{event_seq},0,{make_csv_line(user_id=event_seq % 2)}",
        )
        (tmp_path / "draft").rename(input_dir / f"{event_seq}.csv")

    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    job = events.GlobalKpisJob(spark, str(tmp_path / "output"))
    query = job.start(
        str(input_dir), interval="100 milliseconds", file_format="csv", header=True
    )
    try:
        for event_seq in (1, 2):
            write_csv_event(event_seq)
            # The first call can return based on a directory listing that started before the file arrived.
            query.processAllAvailable()
            query.processAllAvailable()
            assert rows(job.result(), "total_events") == [(event_seq,)]
    finally:
        query.stop()
    write_csv_event(3)
    job.start(str(input_dir), file_format="csv", header=True).awaitTermination()
    assert rows(job.result()) == [(3, 30, 2, 1, 15)]


def test_state_partitions_are_independent_of_session_shuffle_partitions(
    spark, tmp_path, deliveries, settings
):
    settings("spark.sql.shuffle.partitions", 500)
    harness = StreamingJobHarness(
        spark, tmp_path, partial(events.SalesMetricsJob, state_partitions=3)
    )
    harness.deliver(deliveries[0], RAW_EVENT_SCHEMA)
    harness.catch_up()
    assert (
        len(list((tmp_path / "output" / "progress" / "state" / "0").glob("[0-9]*")))
        == 3
    )
    assert spark.conf.get("spark.sql.shuffle.partitions") == "500"


def test_state_scan_is_pruned_for_small_batch(spark, tmp_path, settings):
    table = VersionedTable(spark, str(tmp_path), arrange=state.by_slot)
    table.replace(spark.range(400_000).selectExpr("id DIV 4 AS user_id"))
    settings("spark.sql.adaptive.enabled", False)
    pruned_df = state.prune_state_for_batch(
        table.read(), spark.range(0, 99_999, 9_000).toDF("user_id")
    )
    assert len(pruned_df.collect()) == 4 * 12
    scan = pruned_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() < 400_000 / 10


def test_job_raises_instead_of_skipping_batches_after_checkpoint_loss(
    spark, tmp_path, odd
):
    job = events.SegmentSalesJob(spark, str(tmp_path), inputs.labels(spark, odd))
    job.apply(inputs.events(spark, odd), 3)
    with pytest.raises(InputError, match="back at batch 0"):
        job.apply(inputs.events(spark, odd), 0)


def test_profiles_remain_correct_after_compaction(spark, tmp_path, odd, deliveries):
    def make_job(spark, output_path):
        job = events.UserProfilesJob(spark, output_path)
        job.table.max_folders = job.tallies.max_folders = 1
        return job

    harness = StreamingJobHarness(spark, tmp_path, make_job)
    for records in deliveries:
        harness.deliver(records, RAW_EVENT_SCHEMA)
    assert_same_rows(harness.catch_up().result(), run_sql(users_sql.USER_FEATURES, odd))


def test_clean_events_are_appended_once_and_idle_restart_writes_nothing(
    spark, tmp_path, odd, deliveries
):
    harness = StreamingJobHarness(spark, tmp_path, events.CleanEventsJob)
    for batches in (deliveries[:2], deliveries[2:]):
        for records in batches:
            harness.deliver(records, RAW_EVENT_SCHEMA)
        harness.catch_up()
    written_paths = set((tmp_path / "output" / "table").rglob("*"))
    assert_same_rows(harness.catch_up().result(), run_sql(events_sql.CLEAN_EVENTS, odd))
    assert set((tmp_path / "output" / "table").rglob("*")) == written_paths
    partition_dirs = {
        path.parent.name for path in written_paths if path.suffix == ".parquet"
    }
    assert partition_dirs == {f"file_idx={file_idx}" for file_idx in (0, 1, 3, 6)}


def test_scoring_uses_saved_model_for_every_batch(spark, tmp_path, odd, monkeypatch):
    inputs.model(spark, odd).save(spark, str(tmp_path / "model.json"))
    model = SegmentModel.load(spark, str(tmp_path / "model.json"))
    harness = StreamingJobHarness(
        spark, tmp_path, partial(segments.SegmentScoringJob, model=model)
    )
    stored_profiles = odd_tables.build()["stored_profiles"]
    for records in (stored_profiles[:1], stored_profiles[1:50], stored_profiles[50:]):
        harness.deliver(records)
    harness.crash_after_saving(monkeypatch)
    assert_same_rows(
        harness.catch_up().result(), run_sql(segments_sql.ASSIGN_SEGMENTS, odd)
    )


@pytest.mark.parametrize("files_per_batch", [1, 2])
def test_scoring_upserts_label_from_latest_user_profile(
    spark, tmp_path, files_per_batch
):
    model = SegmentModel(IDENTITY_SCALER, {1: [0.0] * 8, 2: [9.0] + [0.0] * 7})
    harness = StreamingJobHarness(
        spark, tmp_path, partial(segments.SegmentScoringJob, model=model)
    )
    harness.deliver(make_profile_records([[8], [9]]))
    harness.deliver(make_profile_records([[1]]))
    job = harness.make_job()
    job.start(
        str(harness.folder), maxFilesPerTrigger=files_per_batch
    ).awaitTermination()
    assert rows(job.result()) == [(0, 1, 1.0), (1, 2, 0.0)]


def test_mini_batch_kmeans_error_is_near_optimal(
    spark, tmp_path, generated, monkeypatch
):
    profiles_df = inputs.profiles(spark, generated)
    harness = StreamingJobHarness(
        spark,
        tmp_path,
        partial(segments.MiniBatchKMeansJob, scaler=scaling.fit_scaler(profiles_df)),
    )
    records = profiles_df.toArrow().to_pylist()
    for offset in range(3):
        harness.deliver(records[offset::3])
    harness.crash_after_saving(monkeypatch)
    job = harness.catch_up()
    assert sum(job.models.latest()["weights"]) == len(records)

    points = brute_force.to_user_matrix(inputs.vectors(spark, generated))
    cluster_stats = np.array(rows(job.evaluate(profiles_df)))
    squared_distances = brute_force.squared_distances(points, cluster_stats[:, 3:])
    assert (
        cluster_stats[:, 1].tolist()
        == np.bincount(squared_distances.argmin(axis=1)).tolist()
    )
    assert cluster_stats[:, 2].sum() == pytest.approx(
        squared_distances.min(axis=1).sum()
    )
    assert cluster_stats[:, 2].sum() <= 1.15 * brute_force.best_kmeans_error(points, 5)


def test_late_arriving_users_get_their_own_segment(spark, tmp_path):
    harness = StreamingJobHarness(
        spark,
        tmp_path,
        partial(segments.MiniBatchKMeansJob, scaler=IDENTITY_SCALER, count=3),
    )
    harness.deliver([])
    harness.deliver(make_profile_records([[0]] * 10))
    assert harness.catch_up().centres()[:, 0].tolist() == [0, 0, 0]
    harness.deliver(make_profile_records([[2]] * 10 + [[100]] * 10))
    harness.deliver(make_profile_records([[1000]]))
    assert sorted(harness.catch_up().centres()[:, 0]) == [1, 100, 1000]


def test_task_count_scales_with_input_size_and_session_config_is_restored(
    spark, tmp_path, deliveries, monkeypatch, settings
):
    settings("spark.sql.adaptive.coalescePartitions.minPartitionSize", 1)
    monkeypatch.setattr(sizing, "TASK_BYTES", 4096)
    monkeypatch.setattr(sizing, "ROW_GROUP_BYTES", 256)
    write_parquet(tmp_path / "inbox" / "1.parquet", deliveries[1], RAW_EVENT_SCHEMA)
    job = events.UserProfilesJob(spark, str(tmp_path / "output"))
    original_conf = spark.conf.getAll
    stages = collect_completed_stages(spark, lambda: job.run(str(tmp_path / "inbox")))
    assert (
        max(stage.numCompleteTasks() for stage in stages if stage.shuffleReadRecords())
        > 8
    )
    assert spark.conf.getAll == original_conf
    assert_same_rows(
        job.result(),
        user_profiles(job.prepare(spark.read.parquet(str(tmp_path / "inbox")))),
    )
