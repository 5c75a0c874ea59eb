"""Ingestion job: build the clean event table and the sales report from CSV exports."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession

from shoptrail.errors import InputError, MissingInputError, SchemaError
from shoptrail.operators import quality, sketches
from shoptrail.operators.cleaning import clean_events, rejected_events
from shoptrail.plans.report import (
    TOTALS_SCHEMA,
    load_report,
    build_sales_report,
    update_report,
)
from shoptrail.plans.workspace import Workspace
from shoptrail.schemas import CLEAN_EVENT_SCHEMA, CSV_COLUMNS, to_ddl
from shoptrail.sources import files
from shoptrail.sources.event_csv import EventCsvReader
from shoptrail.sources.event_files import (
    MONTHLY_FILES,
    EventFile,
    discover_files,
    list_event_files,
)
from shoptrail.sources.scratch import materialize
from shoptrail.sources.sizing import SMALL_ROW_GROUPS, unsorted_writes
from shoptrail.sources.tables import (
    read_table,
    replace_partitions,
    save_table,
    create_local_table,
    write_table,
)

log = logging.getLogger(__name__)


def open_exports(spark: SparkSession, exports: Sequence[EventFile]) -> EventCsvReader:
    """Return a reader for the exports. Raise on an invalid header so the report never silently omits a month."""
    reader = EventCsvReader(spark, exports)
    invalid_paths = [export.path for export in exports if not reader.header_ok(export)]
    if invalid_paths:
        raise SchemaError(
            f"The header of {', '.join(invalid_paths)} must name each of {', '.join(CSV_COLUMNS)} once"
        )
    return reader


def save_clean_events(raw_events: DataFrame, workspace: Workspace) -> None:
    """Clean raw events and overwrite the clean event table. Source files with no valid rows get no partition."""
    with unsorted_writes(raw_events.sparkSession):
        write_table(
            clean_events(raw_events),
            workspace.clean_events,
            ["file_idx"],
            **SMALL_ROW_GROUPS,
        )


def load_clean_events(spark: SparkSession, workspace: Workspace) -> DataFrame:
    """Load the full clean event table, falling back to the streaming output if batch ingestion has never run."""
    has_stream_output = files.exists(
        spark, f"{workspace.streamed_events}/_spark_metadata"
    )
    if has_stream_output and not files.exists(spark, workspace.clean_events):
        return (
            spark.read.schema(to_ddl(CLEAN_EVENT_SCHEMA))
            .parquet(workspace.streamed_events)
            .selectExpr(*CLEAN_EVENT_SCHEMA)
        )
    return read_table(spark, workspace.clean_events, CLEAN_EVENT_SCHEMA)


def refresh_report(spark: SparkSession, workspace: Workspace) -> dict:
    """Recompute the saved sales report from the clean event table and return its totals."""
    report = build_sales_report(load_clean_events(spark, workspace))
    update_report(spark, workspace.report, report)
    return {name: report[name] for name in TOTALS_SCHEMA}


def ingest(
    spark: SparkSession,
    input_folder: str,
    workspace: Workspace,
    file_names: Sequence[str] = MONTHLY_FILES,
    *,
    in_parts: bool = False,
) -> dict:
    """Ingest a folder of CSV exports, writing the clean event table and the sales report.

    Returns the report totals, plus counts of malformed lines and of rows dropped during cleaning.
    The CSV data is parsed once, without a shuffle; the report is computed from the Parquet output.
    """
    exports = discover_files(
        spark,
        list_event_files(spark, {input_folder: input_folder}, in_parts=in_parts),
        file_names,
    )
    if not exports:
        raise MissingInputError(f"There are no CSV files in {input_folder}")
    log.info("Reading %d CSV files from %s", len(exports), input_folder)
    line_metrics = Observation()
    save_clean_events(open_exports(spark, exports).events(line_metrics), workspace)
    totals = refresh_report(spark, workspace)
    rejected_counts = {
        "unreadable_lines": line_metrics.get["unreadable_lines"],
        "dropped_rows": line_metrics.get["readable_lines"] - totals["total_events"],
    }
    update_report(
        spark,
        workspace.report,
        {"source_files": [export.path for export in exports], **rejected_counts},
    )
    return totals | rejected_counts


def overwrite_source_files(
    raw_events: DataFrame, file_indices: Sequence[int], workspace: Workspace
) -> dict:
    """Overwrite the partitions of redelivered source files, refresh the report, and return its totals.

    ``raw_events`` must hold the full new content of the files in ``file_indices``. A file with no valid rows
    ends up with an empty partition, and other partitions are untouched. The operation is idempotent,
    so it can be retried to complete a failed overwrite.
    """
    replace_partitions(
        clean_events(raw_events), workspace.clean_events, "file_idx", file_indices
    )
    return refresh_report(raw_events.sparkSession, workspace)


def reingest(
    spark: SparkSession,
    input_folder: str,
    workspace: Workspace,
    *,
    in_parts: bool = False,
) -> dict:
    """Run :func:`overwrite_source_files` on a folder of CSV files, whose names must match previously ingested files."""
    ingested_paths = load_report(spark, workspace.report).get("source_files", [])
    delivered_files = list_event_files(
        spark, {input_folder: input_folder}, in_parts=in_parts
    )
    parts_by_path = {export.path: export.parts for export in delivered_files}
    if not parts_by_path:
        raise MissingInputError(f"There are no CSV files in {input_folder}")
    if unknown_paths := sorted(parts_by_path.keys() - set(ingested_paths)):
        raise InputError(
            f"{', '.join(unknown_paths)} cannot replace anything: no file of that name was ingested"
        )
    exports = [
        EventFile(input_folder, path, parts_by_path.get(path, ()), file_idx)
        for file_idx, path in enumerate(ingested_paths)
    ]
    return overwrite_source_files(
        open_exports(spark, exports).events(),
        list(map(ingested_paths.index, parts_by_path)),
        workspace,
    )


def reingest_months(
    spark: SparkSession,
    delivered_files: Sequence[EventFile],
    workspace: Workspace,
    file_names: Sequence[str] = MONTHLY_FILES,
) -> DataFrame:
    """Run :func:`overwrite_source_files` on the valid data in a delivery, quarantining malformed lines.

    Position in ``file_names`` sets each file's index; unlisted files are ignored. Returns one row per name with
    ``file_idx``, ``malformed_lines`` and ``action``: ``kept`` (not delivered), ``refused`` (invalid header,
    partition unchanged), ``withdrawn`` (header only), or otherwise ``replaced``.
    """
    parts_by_path = {export.path: export.parts for export in delivered_files}
    reader = EventCsvReader(
        spark,
        [
            EventFile("", name, parts_by_path.get(name, ()), file_idx)
            for file_idx, name in enumerate(file_names)
        ],
    )
    line_audit = materialize(quality.build_line_audit(reader.lines()))
    malformed_lines = save_table(
        quality.unreadable_lines(line_audit), workspace.unreadable_lines
    )

    outcomes, indices_to_overwrite = [], []
    for file_stats in quality.reconcile_line_counts(
        reader.files(), line_audit, malformed_lines
    ).collect():
        file_idx = file_names.index(file_stats.path)
        if file_stats.path not in parts_by_path or not file_stats.header_ok:
            outcomes.append(
                (file_idx, "refused" if file_stats.path in parts_by_path else "kept", 0)
            )
        else:
            outcomes.append(
                (
                    file_idx,
                    "replaced" if file_stats.data_lines else "withdrawn",
                    file_stats.unreadable_lines,
                )
            )
            indices_to_overwrite.append(file_idx)
    overwrite_source_files(reader.events(), indices_to_overwrite, workspace)
    return create_local_table(
        spark,
        outcomes,
        {"file_idx": "int", "action": "string", "malformed_lines": "bigint"},
    )


def quarantine_events(raw_events: DataFrame, workspace: Workspace) -> DataFrame:
    """Quarantine rejected events with their rejection reasons for later repair, and return the saved table."""
    return save_table(rejected_events(raw_events), workspace.rejected_events)


def save_id_sketches(events: DataFrame, workspace: Workspace) -> DataFrame:
    """Save sketches for estimating distinct user and product counts, and return the saved table."""
    return save_table(sketches.id_sketches(events), workspace.id_sketches, ["file_idx"])
