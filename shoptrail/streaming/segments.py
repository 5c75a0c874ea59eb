"""Streaming jobs over user profiles: scoring with a saved model and incremental segment training."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from shoptrail import defaults
from shoptrail.operators import kmeans
from shoptrail.operators.centres import (
    best_centres,
    error,
    run_lloyd,
    init_kmeans_plus_plus,
)
from shoptrail.operators.model import SegmentModel
from shoptrail.operators.scaling import Scaler
from shoptrail.schemas import PROFILE_SCHEMA
from shoptrail.sources.versions import CommitLog
from shoptrail.streaming.job import (
    StreamJob,
    TableJob,
    is_batch_committed,
    latest_per_user,
)

# Maximum number of weighted points used to summarise all users seen so far.
MICRO_CLUSTERS = 256

# A restart renumbers the segments, so accept it only if its error is below this fraction of the warm-start error.
RESTART_GAIN = 0.95


class SegmentScoringJob(TableJob):
    """Assigns each incoming profile to its nearest centre, using a saved model rather than per-batch statistics.

    The label table has one row per user, based on their most recently delivered profile.
    """

    columns = PROFILE_SCHEMA

    def __init__(self, spark: SparkSession, output: str, model: SegmentModel):
        super().__init__(spark, output)
        self.model = model

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        timestamped_df = stream_df.selectExpr(
            "*", "_metadata.file_modification_time AS delivered"
        )
        return self.model.score(timestamped_df, keep=["delivered"])

    def changes(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        labels_df = batch_df.selectExpr(
            "user_id", "centre_id", "distance", "delivered", f"{batch_id}L AS batch_id"
        )
        return latest_per_user(
            labels_df, "struct(delivered, centre_id, distance)"
        ).drop("delivered")

    def combine(self, changes_df: DataFrame) -> DataFrame:
        return latest_per_user(changes_df)

    def result(self) -> DataFrame:
        return self.table.read().drop("batch_id")


class MiniBatchKMeansJob(StreamJob):
    """Incrementally fits segment centres to incoming profiles, using a pre-fitted scaler.

    Spark reduces each batch to a few hundred weighted micro-clusters. These are merged with those of earlier
    batches, and the centres are fitted to the result (Guha et al., "Clustering data streams", 2003). Unlike
    running means of the centres alone, this lets a user group that appears late in the stream form its own segment.
    """

    columns = PROFILE_SCHEMA

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        scaler: Scaler,
        count: int = defaults.NUM_SEGMENTS,
        seed: int = defaults.SEED,
    ):
        super().__init__(spark, output)
        self.scaler = scaler
        self.count = count
        self.seed = seed
        self.models = CommitLog(spark, f"{output}/models")

    def sink(self, stream_df: DataFrame) -> DataStreamWriter:
        return self.scaler.transform(stream_df).writeStream.foreachBatch(self.learn)

    def learn(self, features_df: DataFrame, batch_id: int) -> None:
        """Update the saved model from one batch unless the batch is already committed."""
        saved_model = self.models.latest()
        if is_batch_committed(saved_model, batch_id):
            return
        points, weights = kmeans.build_micro_clusters(
            features_df, MICRO_CLUSTERS, self.seed
        )
        if not len(points):
            return
        if saved_model:
            points = np.r_[saved_model["points"], points]
            weights = np.r_[saved_model["weights"], weights]

        centres = best_centres(points, weights, self.count, self.seed)
        if saved_model and len(saved_model["centres"]) == len(centres):
            warm_start_centres, _ = run_lloyd(
                points, weights, np.array(saved_model["centres"])
            )
            if error(points, weights, centres) >= RESTART_GAIN * error(
                points, weights, warm_start_centres
            ):
                centres = warm_start_centres

        if len(points) > MICRO_CLUSTERS:
            initial_centres = init_kmeans_plus_plus(
                points, weights, MICRO_CLUSTERS, np.random.default_rng(self.seed)
            )
            points, weights = run_lloyd(points, weights, initial_centres)
        self.models.publish(
            batch_id=batch_id,
            centres=centres.tolist(),
            points=points.tolist(),
            weights=weights.tolist(),
        )

    def centres(self) -> np.ndarray:
        """Return the ``count`` current centres, padding with the last one if too few distinct profiles have been seen."""
        fitted_centres = np.array(
            self.models.latest().get("centres", np.zeros((1, kmeans.DIMENSIONS)))
        )
        return np.pad(
            fitted_centres, [(0, self.count - len(fitted_centres)), (0, 0)], mode="edge"
        )

    def evaluate(self, profiles_df: DataFrame) -> DataFrame:
        """Return each segment's current centre, the number of profiles assigned to it, and their error."""
        return kmeans.evaluate(self.scaler.transform(profiles_df), self.centres())
