"""Queries for file discovery, event cleaning and data quality."""

import logging

from pyspark.sql import DataFrame, SparkSession

from shoptrail.operators import quality
from shoptrail.plans import ingest
from shoptrail.plans.workspace import Workspace
from shoptrail.queries import inputs
from shoptrail.sources import event_files
from shoptrail.sources.scratch import materialize
from shoptrail.sources.sizing import small_task_session

log = logging.getLogger(__name__)


def discover_event_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the files to ingest from each landing folder, in order. Log a warning for folders with no CSV files."""
    listing = materialize(
        event_files.build_file_listing(inputs.table(spark, data_dir, "export_lines"))
    )
    for row in event_files.folders_without_csv(listing).toLocalIterator():
        log.warning("The folder %s has no CSV file", row.folder)
    return event_files.select_files_to_ingest(listing).select(
        "folder", "path", "file_idx", "chosen_by", "data_lines"
    )


def clean_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid events with time parts, top-level category and price bucket, as used by downstream queries."""
    return inputs.events(spark, data_dir)


def rejected_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the events rejected during cleaning and return them with their rejection reasons."""
    raw_events = inputs.table(spark, data_dir, "shop_events")
    quarantined_events = ingest.quarantine_events(
        raw_events, Workspace.temporary(spark, "quarantine")
    )
    return quarantined_events.select(
        "event_seq", "file_idx", "reason", "event_time", "user_id"
    )


def event_quality_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute data quality metrics per source file: duplicates, dropped rows, unknown values and late events."""
    # Nearly all rows are unique, so each task holds its entire input while detecting duplicates.
    session = small_task_session(spark, inputs.location(data_dir, "shop_events"))
    return quality.quality_by_file(inputs.table(session, data_dir, "shop_events"))
