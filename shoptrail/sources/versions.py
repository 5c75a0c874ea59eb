"""Versioned storage for tables and models, with atomic commits.

Each commit first writes its Parquet files to a folder that no reader uses, then publishes a small
numbered JSON log entry listing the folders to read. Only one writer at a time is supported.
"""

from collections.abc import Callable
from itertools import count
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from shoptrail.errors import MissingInputError
from shoptrail.schemas import to_ddl
from shoptrail.sources import files
from shoptrail.sources.sizing import SMALL_ROW_GROUPS
from shoptrail.sources.tables import write_table

MAX_FOLDERS = 16

# Small Parquet pages let filters on the sort column skip nearly all non-matching rows.
_WRITER_OPTIONS = {"parquet.page.row.count.limit": 2_000, **SMALL_ROW_GROUPS}


class CommitLog:
    """An append-only log of immutable JSON entries. The latest entry defines the current state."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._version = 0

    def latest(self) -> dict:
        """Return the latest entry, or an empty dict if there is none. Uses exponential search to avoid a listing."""
        step = 1
        while step:
            if files.exists(self.spark, self._location(self._version + step)):
                self._version, step = self._version + step, 2 * step
            else:
                step //= 2
        return (
            files.read_json(self.spark, self._location(self._version))
            if self._version
            else {}
        )

    def publish(self, **entry: Any) -> None:
        """Append an entry to the log."""
        version = self.latest().get("version", 0) + 1
        files.write_json(
            self.spark,
            self._location(version),
            {**entry, "version": version},
            replace=False,
        )

    def _location(self, version: int) -> str:
        return f"{self.folder}/{version:012d}.json"


class VersionedTable:
    """A Parquet table with atomic overwrites and appends.

    ``combine`` merges rows appended by different commits into the table's current rows, for example
    by summing counts or keeping the latest row per key. It is applied on read. Once there are
    ``max_folders`` folders, the newest are compacted into one; a large, older folder is rewritten only once as
    much data has been appended after it. ``arrange`` sets the data layout before each write.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        combine: Callable[[DataFrame], DataFrame] = lambda df: df,
        max_folders: int = MAX_FOLDERS,
        arrange: Callable[[DataFrame], DataFrame] = lambda df: df,
    ):
        self.spark = spark
        self.location = location
        self.combine = combine
        self.max_folders = max_folders
        self.arrange = arrange
        self.journal = CommitLog(spark, f"{location}/journal")

    def notes(self) -> dict:
        """Return the writer's metadata for the current version, or an empty dict before the first commit."""
        return self.journal.latest().get("notes", {})

    def read(self) -> DataFrame:
        """Read the current snapshot. It remains readable until two more versions have been published."""
        commit = self._current()
        df = self._scan(commit)
        return self.combine(df) if len(commit["folders"]) > 1 else df

    def read_uncombined(self) -> DataFrame:
        """Read the rows as stored, for callers that filter before applying ``combine``."""
        return self._scan(self._current())

    def replace(self, df: DataFrame, **metadata: Any) -> None:
        """Overwrite the table with ``df``, which may be derived from the current version."""
        self._publish(df, [], metadata)

    def append(self, df: DataFrame, **metadata: Any) -> None:
        """Append ``df``. Rows within the batch must already be combined."""
        commit = self.journal.latest()
        folders = commit.get("folders", [])
        if len(folders) >= self.max_folders:
            sizes = [
                files.total_size(self.spark, f"{self.location}/{folder}")
                for folder in folders
            ]
            num_retained = next(
                (i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])),
                len(sizes) - 1,
            )
            df = self.combine(
                self._scan({**commit, "folders": folders[num_retained:]})
                .select(df.columns)
                .union(df)
            )
            folders = folders[:num_retained]
        self._publish(df, folders, metadata)

    def _current(self) -> dict:
        commit = self.journal.latest()
        if not commit:
            raise MissingInputError(f"Nothing has been saved at {self.location} yet")
        return commit

    def _scan(self, commit: dict) -> DataFrame:
        locations = [f"{self.location}/{folder}" for folder in commit["folders"]]
        return self.spark.read.schema(commit["schema"]).parquet(*locations)

    def _publish(
        self, df: DataFrame, retained_folders: list[str], metadata: dict
    ) -> None:
        # Reuse folders that the last two versions do not reference, which bounds the table's size.
        commit = self.journal.latest()
        folders = commit.get("folders", [])
        in_use = {*folders, *commit.get("previous_folders", [])}
        target = next(
            folder for folder in map("data-{}".format, count()) if folder not in in_use
        )
        df = self.arrange(df)
        write_table(df, f"{self.location}/{target}", **_WRITER_OPTIONS)
        self.journal.publish(
            folders=[*retained_folders, target],
            previous_folders=folders,
            schema=to_ddl(dict(df.dtypes)),
            notes=metadata,
        )
