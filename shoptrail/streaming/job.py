"""Base classes for streaming jobs: file source setup, checkpointing and exactly-once batch processing."""

from abc import ABC, abstractmethod
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from shoptrail.errors import InputError
from shoptrail.functions import named
from shoptrail.schemas import ColumnTypes, to_ddl
from shoptrail.sources.sizing import limit_task_size, unsorted_writes
from shoptrail.sources.versions import VersionedTable

_SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
_START_LOCK = Lock()


class StreamJob(ABC):
    """A job that streams files from an input directory and stores its checkpoint and result under ``output``."""

    columns: ColumnTypes
    """The declared schema of the input files."""

    def __init__(self, spark: SparkSession, output: str):
        self.spark = spark
        self.output = output

    def start(
        self,
        input_dir: str,
        *,
        interval: str | None = None,
        file_format: str = "parquet",
        **options: object,
    ) -> StreamingQuery:
        """Start or resume the job on the files under ``input_dir``, which must be placed there atomically.

        With a trigger ``interval`` such as ``"1 minute"``, the job runs until stopped; otherwise it processes the
        available files and terminates. ``options`` are passed to the file source, for example ``maxFilesPerTrigger``.
        """
        reader = self.spark.readStream.format(file_format).schema(to_ddl(self.columns))
        stream_df = reader.options(recursiveFileLookup=True, **options).load(input_dir)
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.sink(stream_df)
            .trigger(**trigger)
            .option("checkpointLocation", f"{self.output}/progress")
        )
        return self.launch(writer)

    def run(self, input_dir: str, **options: object) -> None:
        """:meth:`start` the job and await termination. Task size is capped, so larger inputs create more tasks."""
        with limit_task_size(self.spark, input_dir, self.output), unsorted_writes(
            self.spark
        ):
            self.start(input_dir, **options).awaitTermination()

    @abstractmethod
    def sink(self, stream_df: DataFrame) -> DataStreamWriter:
        """Apply the job's transformations to the stream and return its writer."""

    def launch(self, writer: DataStreamWriter) -> StreamingQuery:
        """Start the query from the fully configured writer."""
        return writer.start()


class AggregateJob(StreamJob):
    """A job that maintains an aggregate in Spark's state store and saves a summary of it after every batch.

    ``state_partitions`` is fixed at the first start and defaults to one per core. Each partition adds a task and a file
    to every batch, so the thousands of shuffle partitions used for large batch jobs would be far too many.
    """

    def __init__(
        self, spark: SparkSession, output: str, state_partitions: int | None = None
    ):
        super().__init__(spark, output)
        self.table = VersionedTable(spark, f"{output}/table")
        self.state_partitions = (
            state_partitions or spark.sparkContext.defaultParallelism
        )

    @abstractmethod
    def aggregate(self, stream_df: DataFrame) -> DataFrame:
        """Build the streaming aggregation."""

    def summary(self, state_df: DataFrame) -> DataFrame:
        """Return the rows to save from the aggregation state."""
        return state_df

    def sink(self, stream_df: DataFrame) -> DataStreamWriter:
        # The write is idempotent: a replayed batch produces the same summary.
        def write_summary(state_df: DataFrame, batch_id: int) -> None:
            self.table.replace(self.summary(state_df), batch_id=batch_id)

        return (
            self.aggregate(stream_df)
            .writeStream.outputMode("complete")
            .foreachBatch(write_summary)
        )

    def launch(self, writer: DataStreamWriter) -> StreamingQuery:
        # There is no per-query option for the state partition count; a query copies the session config at startup.
        with _START_LOCK:
            original_partitions = self.spark.conf.get(_SHUFFLE_PARTITIONS_SETTING)
            self.spark.conf.set(_SHUFFLE_PARTITIONS_SETTING, self.state_partitions)
            try:
                return writer.start()
            finally:
                self.spark.conf.set(_SHUFFLE_PARTITIONS_SETTING, original_partitions)

    def result(self) -> DataFrame:
        """Return the summary as of the last committed batch."""
        return self.table.read()


class TableJob(StreamJob):
    """A job that appends each batch's changes to a versioned table, which merges them.

    Each table version records its batch id in the commit metadata. If Spark replays a batch after a failure,
    the batch is recognised by that id and skipped.
    """

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self.table = VersionedTable(spark, f"{output}/table", self.combine)

    @abstractmethod
    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the stateless, row-level transformations to the stream."""

    @abstractmethod
    def changes(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Return the rows to append to the table for one batch of :meth:`prepare` output."""

    @abstractmethod
    def combine(self, changes_df: DataFrame) -> DataFrame:
        """Merge the changes from multiple batches into the table's current rows."""

    def sink(self, stream_df: DataFrame) -> DataStreamWriter:
        return self.prepare(stream_df).writeStream.foreachBatch(self.apply)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Append one batch's changes unless the batch is already committed."""
        if not is_batch_committed(self.table.notes(), batch_id):
            self.table.append(self.changes(batch_df, batch_id), batch_id=batch_id)

    def result(self) -> DataFrame:
        """Return the result as of the last committed batch."""
        return self.table.read()


def is_batch_committed(metadata: dict, batch_id: int) -> bool:
    """Return whether the commit metadata already records this batch. Spark only ever replays the last batch."""
    last_batch_id = metadata.get("batch_id", -1)
    if last_batch_id > batch_id:
        raise InputError(
            f"The result holds batch {last_batch_id}, but the saved progress is back at batch {batch_id}"
        )
    return last_batch_id == batch_id


def latest_per_user(df: DataFrame, order_by: str = "batch_id") -> DataFrame:
    """Deduplicate by user, keeping the row with the highest ``order_by`` value."""
    latest_expr = f"max_by(struct({', '.join(df.columns)}), {order_by})"
    return df.groupBy("user_id").agg(*named(latest=latest_expr)).select("latest.*")
