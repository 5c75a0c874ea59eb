"""Ingest valid records from drop folders that may contain malformed data, and audit every input line.

``exports`` is the file listing returned by :func:`shoptrail.sources.event_files.list_event_files`.
Each folder is a separate input, but all are read in a single scan.
"""

import logging
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from shoptrail.operators import kpis, quality
from shoptrail.operators.cleaning import clean_events
from shoptrail.plans.report import update_report
from shoptrail.plans.workspace import Workspace
from shoptrail.sources.event_csv import EventCsvReader
from shoptrail.sources.event_files import MONTHLY_FILES, EventFile, discover_files
from shoptrail.sources.scratch import materialize
from shoptrail.sources.tables import save_table

log = logging.getLogger(__name__)


def ingest_drop_folders(
    spark: SparkSession,
    folders: Iterable[str],
    exports: Sequence[EventFile],
    workspace: Workspace,
    file_names: Sequence[str] = MONTHLY_FILES,
) -> DataFrame:
    """Write the folders' cleaned events, partitioned by folder and source file, and return per-file KPIs.

    Folders without CSV files and files with an invalid header do not fail the job. They are logged and listed in
    the report. A file with an invalid header keeps its index and gets zero counts.
    """
    reader = EventCsvReader(spark, discover_files(spark, exports, file_names))
    file_keys = ["folder", "file_idx"]
    events = save_table(
        clean_events(reader.events(), keep=["folder"]),
        workspace.clean_events,
        file_keys,
    )

    issues = {
        "folders_without_csv": sorted(
            set(folders) - {file.folder for file in reader.exports}
        ),
        "unsound_headers": [
            f"{file.folder}/{file.path}"
            for file in reader.exports
            if not reader.header_ok(file)
        ],
    }
    update_report(spark, workspace.report, issues)
    for issue, paths in issues.items():
        if paths:
            log.warning("Skipped %s: %s", issue.replace("_", " "), ", ".join(paths))

    file_kpis = (
        reader.files()
        .join(kpis.compute_kpis(events, file_keys), file_keys, "left")
        .fillna(0)
    )
    return file_kpis.selectExpr(*file_keys, "path", *kpis.KPI_COLUMNS)


def validate_drop_folders(
    spark: SparkSession, exports: Sequence[EventFile], workspace: Workspace
) -> DataFrame:
    """Reconcile line counts for every CSV file, and quarantine malformed lines with their rejection reason."""
    reader = EventCsvReader(spark, exports)
    audit_df = materialize(quality.build_line_audit(reader.lines()))
    quarantined_df = save_table(
        quality.unreadable_lines(audit_df), workspace.unreadable_lines
    )
    return quality.reconcile_line_counts(reader.files(), audit_df, quarantined_df)
