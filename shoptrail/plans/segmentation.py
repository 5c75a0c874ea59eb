"""Segmentation job: fit and save a model on profiles, with segment labels, statistics, similarities and audiences."""

import logging
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from shoptrail import defaults
from shoptrail.errors import MissingInputError
from shoptrail.operators import classification, kmeans, scaling, segments, similarity
from shoptrail.operators.model import SegmentModel
from shoptrail.plans.report import update_report
from shoptrail.plans.workspace import Workspace
from shoptrail.schemas import FEATURES, LABEL_SCHEMA, PROFILE_SCHEMA, Z_SCORE_COLUMNS
from shoptrail.session import run_concurrently
from shoptrail.sources import files
from shoptrail.sources.tables import (
    read_table,
    require_columns,
    save_table,
    create_local_table,
    write_table,
)

log = logging.getLogger(__name__)

TABLE_SCHEMAS = {
    "labels": {
        **LABEL_SCHEMA,
        "distance": "double",
        **dict.fromkeys(Z_SCORE_COLUMNS, "double"),
    },
    "statistics": {
        "segment": "int",
        "feature": "string",
        "users": "bigint",
        **dict.fromkeys(
            ["mean_value", "std_value", "min_value", "max_value"], "double"
        ),
    },
    "similarity": {"user_a": "bigint", "user_b": "bigint", "similarity": "double"},
}

AUDIENCE_SCHEMA = {**LABEL_SCHEMA, "segment_name": "string", **PROFILE_SCHEMA}


class Segmentation:
    """The saved model and tables of one segmentation run.

    To keep the outputs consistent, a manifest commits them only after all have been written. Until then,
    neither the new outputs nor those of a previous run can be read.
    """

    def __init__(self, spark: SparkSession, workspace: Workspace):
        self._spark = spark
        self._folder = workspace.segmentation
        self._manifest = f"{self._folder}/manifest.json"
        self._model = f"{self._folder}/model.json"
        self._written: list[str] = []

    def summary(self) -> dict:
        """Return the run summary, including the user count, segment sizes and feature names in vector order."""
        return self._finished()["summary"]

    def read(self, table: str) -> DataFrame:
        """Read one of the tables in ``TABLE_SCHEMAS``."""
        if table not in self._finished()["tables"]:
            raise MissingInputError(
                f"The segmentation at {self._folder} has no {table} table"
            )
        return read_table(self._spark, f"{self._folder}/{table}", TABLE_SCHEMAS[table])

    def model(self) -> SegmentModel:
        """Load the model that produced the labels, so new profiles can be labelled consistently."""
        self._finished()
        return SegmentModel.load(self._spark, self._model)

    @contextmanager
    def replacing(self) -> Iterator[dict]:
        """Invalidate the previous result, yield a summary to populate, and commit it with the new tables on success."""
        files.write_json(self._spark, self._manifest, {})
        self._written, summary = [], {}
        yield summary
        for stale_table in TABLE_SCHEMAS.keys() - self._written:
            if files.exists(self._spark, f"{self._folder}/{stale_table}"):
                write_table(
                    create_local_table(self._spark, [], TABLE_SCHEMAS[stale_table]),
                    f"{self._folder}/{stale_table}",
                )
        files.write_json(
            self._spark,
            self._manifest,
            {"tables": sorted(self._written), "summary": summary},
        )

    def save(self, table: str, df: DataFrame) -> DataFrame:
        """Write one of the tables in ``TABLE_SCHEMAS`` and return the saved table."""
        location = f"{self._folder}/{table}"
        write_table(df.selectExpr(*TABLE_SCHEMAS[table]), location)
        self._written.append(table)
        return read_table(self._spark, location, TABLE_SCHEMAS[table])

    def save_model(self, model: SegmentModel) -> None:
        """Write the model."""
        model.save(self._spark, self._model)

    def _finished(self) -> dict:
        manifest = (
            files.read_json(self._spark, self._manifest)
            if files.exists(self._spark, self._manifest)
            else {}
        )
        if not manifest:
            raise MissingInputError(
                f"There is no complete segmentation at {self._folder}; run that phase first"
            )
        return manifest


def _fit_and_save(
    segmentation: Segmentation,
    vectors: DataFrame,
    scaler: scaling.Scaler,
    count: int,
    seed: int,
) -> dict:
    centroids = kmeans.fit_centres(vectors, count, seed)
    segmentation.save_model(SegmentModel(scaler, centroids))
    labels = segmentation.save("labels", kmeans.with_segments(vectors, centroids))
    statistics = segmentation.save("statistics", segments.segment_stats(labels, count))
    segment_sizes = dict(statistics.select("segment", "users").collect())
    log.info("Users per segment: %s", dict(sorted(segment_sizes.items())))
    return {
        "segmented_users": sum(segment_sizes.values()),
        "n_segments": count,
        "segment_sizes": [segment_sizes[segment] for segment in range(count)],
        "feature_names": list(FEATURES),
    }


def segment_sample(
    profiles: DataFrame,
    workspace: Workspace,
    sample_size: int = defaults.SAMPLE_SIZE,
    count: int = defaults.NUM_SEGMENTS,
    seed: int = defaults.SEED,
) -> Segmentation:
    """Segment a sample of users, and save their labels, segment statistics and full similarity matrix.

    Sampling bounds the cost of the pairwise matrix. To label all users, use :func:`segment_everyone`.
    """
    spark = profiles.sparkSession
    require_columns(profiles, ["user_id", *FEATURES], "profile")
    vectors, scaler = scaling.scale_sample(profiles, sample_size, seed)
    segmentation = Segmentation(spark, workspace)
    with segmentation.replacing() as summary:
        fit_summary, _ = run_concurrently(
            spark,
            lambda: _fit_and_save(segmentation, vectors, scaler, count, seed),
            lambda: segmentation.save(
                "similarity", similarity.similarity_matrix(vectors, sample_size)
            ),
        )
        summary.update(
            fit_summary, similarity_shape=[fit_summary["segmented_users"]] * 2
        )
    return segmentation


def segment_everyone(
    profiles: DataFrame,
    workspace: Workspace,
    count: int = defaults.NUM_SEGMENTS,
    seed: int = defaults.SEED,
) -> Segmentation:
    """Fit the model on all users, and save their labels and segment statistics without a similarity matrix."""
    require_columns(profiles, ["user_id", *FEATURES], "profile")
    scaler = scaling.fit_scaler(profiles)
    vectors = scaler.transform(profiles)
    segmentation = Segmentation(profiles.sparkSession, workspace)
    with segmentation.replacing() as summary:
        summary.update(
            _fit_and_save(segmentation, vectors, scaler, count, seed),
            similarity_shape=None,
        )
    return segmentation


def extend_labels(
    vectors: DataFrame, labels: DataFrame, workspace: Workspace
) -> DataFrame:
    """Predict and save a segment for every user, and record the holdout accuracy in the report."""
    predictions = save_table(
        classification.predict_segments(vectors, labels), workspace.predicted_labels
    )
    accuracy = classification.held_out_accuracy(predictions)
    update_report(
        vectors.sparkSession, workspace.report, {"held_out_accuracy": accuracy}
    )
    log.info(
        "Accuracy on the held-out users: %s, saved in %s", accuracy, workspace.report
    )
    return predictions


def export_audiences(
    profiles: DataFrame,
    labels: DataFrame,
    workspace: Workspace,
    count: int = defaults.NUM_SEGMENTS,
) -> None:
    """Write labelled user profiles partitioned by segment, so each audience can be shared separately."""
    write_table(
        segments.audiences(segments.label(profiles, labels, count)),
        workspace.audiences,
        ["segment"],
    )


def load_audience(
    spark: SparkSession, workspace: Workspace, segment: int | None = None
) -> DataFrame:
    """Load one segment's exported audience using partition pruning, or all audiences if ``segment`` is None."""
    return segments.filter_by_segment(
        read_table(spark, workspace.audiences, AUDIENCE_SCHEMA), segment
    )
