"""Discover CSV exports in input folders and select the ones to ingest."""

import re
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, expr, lit, row_number

from shoptrail.session import run_concurrently
from shoptrail.sources import files
from shoptrail.sources.files import StoredFile
from shoptrail.sources.tables import create_local_table

# Monthly exports for one season, in ingestion order.
MONTHLY_FILES = (
    "2019-Oct.csv",
    "2019-Nov.csv",
    "2019-Dec.csv",
    "2020-Jan.csv",
    "2020-Feb.csv",
    "2020-Mar.csv",
    "2020-Apr.csv",
)

# Year and month of the first monthly export.
FIRST_MONTH = (2019, 10)

_PART_FILE_PATTERN = re.compile(r"(.*\.csv)/part-\d{5}[^/]*")


@dataclass(frozen=True)
class EventFile:
    """A CSV export.

    Consists of a single file or several ordered ``parts``, each starting with a header.
    """

    folder: str
    path: str
    parts: tuple[StoredFile, ...]
    file_idx: int | None = None


def _list_folder_exports(
    spark: SparkSession, folder: str, location: str, in_parts: bool
) -> list[EventFile]:
    parts_by_path = defaultdict(list)
    # Sort by length first so that part-100000 follows part-99999.
    for stored_file in sorted(
        files.walk(spark, location), key=lambda file: (len(file.path), file.path)
    ):
        part_match = in_parts and _PART_FILE_PATTERN.fullmatch(stored_file.path)
        path = part_match[1] if part_match else stored_file.path
        if path.endswith(".csv"):
            parts_by_path[path].append(stored_file)
    return [
        EventFile(folder, path, tuple(parts_by_path[path]))
        for path in sorted(parts_by_path)
    ]


def list_event_files(
    spark: SparkSession, folders: Mapping[str, str], *, in_parts: bool = False
) -> list[EventFile]:
    """Recursively list the ``.csv`` files in ``folders``, a mapping of folder name to location.

    With ``in_parts``, a ``*.csv`` folder of ``part-00000...`` files, as produced by distributed writers,
    is treated as a single export. Part files may be compressed.
    """
    actions = (
        partial(_list_folder_exports, spark, *folder, in_parts)
        for folder in sorted(folders.items())
    )
    listings = run_concurrently(spark, *actions)
    return [export for listing in listings for export in listing]


def select_files_to_ingest(
    listing_df: DataFrame, preferred_names: Sequence[str] = MONTHLY_FILES
) -> DataFrame:
    """Select the files to ingest from a listing with one row per ``folder`` and ``path``.

    If a folder directly contains any of ``preferred_names``, select only those, in that order. Otherwise select
    all its ``.csv`` files recursively, ordered by path. Adds ``file_idx``, the file's zero-based index
    within its folder, and ``chosen_by``, which is ``named`` or ``fallback``.
    """
    folder_window = Window.partitionBy("folder")
    name_position = array_position(
        lit(list(preferred_names)).cast("array<string>"), col("path")
    )
    candidates_df = listing_df.where("endswith(path, '.csv')").withColumn(
        "place", name_position
    )
    selected_df = candidates_df.withColumn(
        "any_named", F.max("place").over(folder_window) > 0
    ).where("place > 0 OR NOT any_named")
    return selected_df.select(
        *listing_df.columns,
        (row_number().over(folder_window.orderBy("place", "path")) - 1).alias(
            "file_idx"
        ),
        expr("IF(any_named, 'named', 'fallback') AS chosen_by"),
    )


def discover_files(
    spark: SparkSession,
    exports: Sequence[EventFile],
    preferred_names: Sequence[str] = MONTHLY_FILES,
) -> list[EventFile]:
    """Return the exports selected by :func:`select_files_to_ingest`, in order and with ``file_idx`` set."""
    exports_by_key = {(export.folder, export.path): export for export in exports}
    listing_df = create_local_table(
        spark, exports_by_key, {"folder": "string", "path": "string"}
    )
    selected = sorted(
        select_files_to_ingest(listing_df, preferred_names)
        .select("folder", "file_idx", "path")
        .collect()
    )
    return [
        replace(exports_by_key[folder, path], file_idx=file_idx)
        for folder, file_idx, path in selected
    ]


def build_file_listing(lines_df: DataFrame) -> DataFrame:
    """Aggregate rows of ``folder``, ``path``, ``line_id`` and ``line`` into one row per file.

    ``data_lines`` counts a file's non-empty lines, excluding its first line.
    """
    data_lines = expr(
        "count_if(line != '') - min_by(int(line != ''), line_id) AS data_lines"
    )
    return lines_df.groupBy("folder", "path").agg(data_lines)


def folders_without_csv(listing_df: DataFrame) -> DataFrame:
    """Return the folders in a listing that have no CSV files to ingest."""
    has_csv = expr("bool_or(endswith(path, '.csv')) AS has_csv")
    return (
        listing_df.groupBy("folder").agg(has_csv).where("NOT has_csv").select("folder")
    )
