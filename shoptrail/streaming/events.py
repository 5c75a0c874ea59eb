"""Streaming jobs over raw events. Each produces exactly the same result as its batch counterpart."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import DataStreamWriter

from shoptrail import defaults
from shoptrail.functions import named
from shoptrail.functions.numbers import exact_sum
from shoptrail.operators import kpis, profiles, sales, segments
from shoptrail.operators.cleaning import clean_events
from shoptrail.operators.skew import aggregate_skewed_keys
from shoptrail.schemas import CLEAN_EVENT_SCHEMA, RAW_EVENT_SCHEMA, to_ddl
from shoptrail.sources.scratch import materialize
from shoptrail.sources.tables import create_local_table
from shoptrail.sources.versions import VersionedTable
from shoptrail.streaming import state
from shoptrail.streaming.job import (
    AggregateJob,
    StreamJob,
    TableJob,
    is_batch_committed,
    latest_per_user,
)


class CleanEventsJob(StreamJob):
    """Appends cleaned events to a Parquet table partitioned by source file."""

    columns = RAW_EVENT_SCHEMA

    def sink(self, stream_df: DataFrame) -> DataStreamWriter:
        writer = (
            clean_events(stream_df)
            .writeStream.format("parquet")
            .partitionBy("file_idx")
        )
        return writer.options(path=f"{self.output}/table", compression="snappy")

    def result(self) -> DataFrame:
        """Return the events from all committed batches."""
        return (
            self.spark.read.schema(to_ddl(CLEAN_EVENT_SCHEMA))
            .parquet(f"{self.output}/table")
            .selectExpr(*CLEAN_EVENT_SCHEMA)
        )


class SalesMetricsJob(AggregateJob):
    """Incrementally updates all sales aggregates. The state holds one row of sums per dimension and entry."""

    columns = RAW_EVENT_SCHEMA

    def aggregate(self, stream_df: DataFrame) -> DataFrame:
        return sales.aggregate_metrics(clean_events(stream_df))

    def result(self) -> DataFrame:
        return sales.fill_missing_entries(self.table.read())


class GlobalKpisJob(StreamJob):
    """Incrementally updates the headline KPIs. The state holds bitmaps of all user and product ids seen so far.

    Each batch looks up only the bitmap words it affects, appends the newly set bits, and adds their count to the totals
    committed with them. Using ``dropDuplicates`` on the stream would shuffle all of a user's events to one task.
    """

    columns = RAW_EVENT_SCHEMA

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        bucket_by_word = partial(state.by_slot, key="word")
        self.table = VersionedTable(
            spark, f"{output}/table", kpis.merge_bitmaps, arrange=bucket_by_word
        )

    def sink(self, stream_df: DataFrame) -> DataStreamWriter:
        return (
            clean_events(stream_df)
            .select("user_id", "product_id", "price")
            .writeStream.foreachBatch(self.apply)
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the KPIs from one batch of cleaned events."""
        if is_batch_committed(self.table.notes(), batch_id):
            return
        bitmaps = materialize(kpis.build_id_bitmaps(batch_df))
        if self.table.notes():
            stored_bitmaps = kpis.merge_bitmaps(
                state.prune_state_for_batch(
                    self.table.read_uncombined(), bitmaps, "word"
                )
            )
            bitmaps = bitmaps.join(
                stored_bitmaps.withColumnRenamed("bits", "seen"),
                ["kind", "word"],
                "left",
            )
            bitmaps = materialize(
                bitmaps.withColumn("bits", expr("bits & ~coalesce(seen, 0)"))
            )
        sum_exprs = [
            exact_sum(name) if name == "revenue" else f"sum({name})"
            for name in kpis.KPI_COLUMNS
        ]
        totals = (
            self._totals()
            .union(kpis.aggregate_bitmaps(bitmaps))
            .selectExpr(*sum_exprs)
            .first()
        )
        self.table.append(
            bitmaps.where("bits != 0").select("kind", "word", "bits"),
            batch_id=batch_id,
            totals=totals,
        )

    def _totals(self) -> DataFrame:
        schema = {
            name: "double" if name == "revenue" else "bigint"
            for name in kpis.KPI_COLUMNS
        }
        return create_local_table(
            self.spark, [self.table.notes().get("totals", [0] * len(schema))], schema
        )

    def result(self) -> DataFrame:
        """Return the KPIs as of the last committed batch."""
        return kpis.format_headline_kpis(self._totals())


class SegmentSalesJob(TableJob):
    """Incrementally updates monthly sales per segment, using static segment labels.

    Valid labels are saved once, and a small batch reads only the labels of its own users. Each batch is aggregated
    per user before the join to avoid skew: joining the stream directly would shuffle all of a hot key's events to one task.
    """

    columns = RAW_EVENT_SCHEMA

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        labels: DataFrame,
        count: int = defaults.NUM_SEGMENTS,
    ):
        super().__init__(spark, output)
        self.labels = labels
        self.count = count
        self.saved_labels = VersionedTable(
            spark, f"{output}/labels", arrange=state.by_slot
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return clean_events(stream_df).select("user_id", "year", "month", "price")

    def changes(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        if not self.saved_labels.notes():
            self.saved_labels.replace(
                segments.filter_valid_labels(self.labels, self.count), batch_id=batch_id
            )
        return segments.segment_sales(
            batch_df,
            state.prune_state_for_batch(self.saved_labels.read(), batch_df),
            self.count,
        )

    def combine(self, changes_df: DataFrame) -> DataFrame:
        return changes_df.groupBy("segment", "period").agg(
            *named(events="sum(events)", revenue=exact_sum("revenue"))
        )

    def result(self) -> DataFrame:
        return self.table.read().selectExpr("*", "revenue / events AS mean_price")


class UserProfilesJob(TableJob):
    """Incrementally maintains an exact profile for every user.

    Each batch appends its partial aggregates to a second table, merges them with the stored aggregates of the
    affected users, and upserts only those users' profiles. Earlier events and other users' aggregates
    are not read again.
    """

    columns = RAW_EVENT_SCHEMA

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        tallies_path = f"{output}/tallies"
        self.tallies = VersionedTable(
            spark, tallies_path, profiles.merge_tallies, arrange=state.by_slot_in_place
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return clean_events(stream_df)

    def changes(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        def build_affected_profiles(tallies_df: DataFrame) -> DataFrame:
            return profiles.profiles_from_aggregates(
                profiles.merge_tallies(state.filter_by_batch_keys(tallies_df, batch_df))
            )

        if not is_batch_committed(self.tallies.notes(), batch_id):
            self.tallies.append(
                aggregate_skewed_keys(batch_df, "user_id", profiles.profile_tallies),
                batch_id=batch_id,
            )
        updated_df = aggregate_skewed_keys(
            state.filter_by_batch_buckets(self.tallies.read_uncombined(), batch_df),
            "user_id",
            build_affected_profiles,
        )
        return updated_df.selectExpr("*", f"{batch_id}L AS batch_id")

    def combine(self, changes_df: DataFrame) -> DataFrame:
        return latest_per_user(changes_df)

    def result(self) -> DataFrame:
        return self.table.read().drop("batch_id")
