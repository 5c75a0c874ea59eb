"""Read CSV exports as raw events, resolving columns by header name and numbering rows in input order.

All files are read in a single scan, and large files are split for parallel reads.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Observation, SparkSession

from shoptrail.functions import named
from shoptrail.schemas import RAW_EVENT_SCHEMA
from shoptrail.sources import csv_lines
from shoptrail.sources.event_files import EventFile
from shoptrail.sources.files import StoredFile
from shoptrail.sources.tables import create_lookup_table, create_local_table
from shoptrail.sources.text_files import TextFileReader

# monotonically_increasing_id() stores the per-task row number in its lower 33 bits.
_ROWS_PER_TASK = 1 << 33
_SEQUENCE_LIMIT = 1 << 63

_EXPORT_SCHEMA = {"folder": "string", "path": "string", "file_idx": "int"}


class EventCsvReader:
    """Reader for CSV exports with header validation. An export with an invalid header yields no events."""

    def __init__(self, spark: SparkSession, exports: Sequence[EventFile]):
        self.spark = spark
        self.exports = list(exports)
        self._text = TextFileReader(
            spark, (part for export in exports for part in export.parts)
        )
        self._headers = {
            part: csv_lines.parse_header(line)
            for part, line in self._text.first_lines().items()
        }

    def header_ok(self, export: EventFile) -> bool:
        """Return whether every part file of the export has a valid header."""
        return all(
            csv_lines.is_valid_header(self._headers[part]) for part in export.parts
        )

    def files(self) -> DataFrame:
        """Return one row per export with ``folder``, ``path``, ``file_idx`` and ``header_ok``."""
        rows = [
            (export.folder, export.path, export.file_idx, self.header_ok(export))
            for export in self.exports
        ]
        return create_local_table(
            self.spark, rows, {**_EXPORT_SCHEMA, "header_ok": "boolean"}
        )

    def events(self, observation: Observation | None = None) -> DataFrame:
        """Return the valid lines as raw events, with their ``folder`` and ``path``.

        The first action on the result records the ``readable_lines`` and ``unreadable_lines`` counts in ``observation``.
        """
        parts = [
            part
            for export in self.exports
            if self.header_ok(export)
            for part in export.parts
        ]
        lines_df = self._parse(parts).selectExpr(
            "folder", "path", *RAW_EVENT_SCHEMA, "problem"
        )
        if observation is not None:
            errors_excluding_headers = f"count(problem) - {len(parts)}"
            metrics = named(
                readable_lines="count_if(problem IS NULL)",
                unreadable_lines=errors_excluding_headers,
            )
            lines_df = lines_df.observe(observation, *metrics)
        return lines_df.where("problem IS NULL").drop("problem")

    def lines(self) -> DataFrame:
        """Return every non-empty line with the columns of :meth:`events`, plus:

        * ``line``: the raw text.
        * ``problem``: the parse error, or null. Always set for headers, which never parse as events.
        * ``header_split``: an ID shared by a header and the lines in its input split, otherwise null. The
          header is the row with the lowest ``event_seq`` in that group.
        """
        header_split = (
            "IF(split_start = 0 AND width > 0, first_seq, NULL) AS header_split"
        )
        return self._parse(self._headers).selectExpr(
            "folder", "path", *RAW_EVENT_SCHEMA, "line", "problem", header_split
        )

    def _parse(self, parts: Iterable[StoredFile]) -> DataFrame:
        text_df = _with_positions(self._text.lines(parts)).where("line != ''")
        lines_df = text_df.join(self._layouts(), "uri", "left").selectExpr(
            "*", "first_seq + position AS event_seq"
        )
        return csv_lines.parse_lines(lines_df)

    def _layouts(self) -> DataFrame:
        """Return one row per part file with its export, first sequence number and header layout."""
        rows = []
        for export_idx, export in enumerate(self.exports):
            header_ok = self.header_ok(export)
            # Each export gets an equal-sized range of sequence numbers, so it can be replaced independently.
            first_seq = export_idx * (_SEQUENCE_LIMIT // len(self.exports))
            for part in export.parts:
                uri = self._text.uri(part)
                layout = csv_lines.get_header_layout(self._headers[part], header_ok)
                rows.append(
                    (
                        uri,
                        export.folder,
                        export.path,
                        export.file_idx,
                        first_seq,
                        *layout,
                    )
                )
                first_seq += part.size + _ROWS_PER_TASK
        return create_lookup_table(
            self.spark,
            rows,
            {
                "uri": "string",
                **_EXPORT_SCHEMA,
                "first_seq": "bigint",
                **csv_lines.LAYOUT_SCHEMA,
            },
        )


def _with_positions(text_df: DataFrame) -> DataFrame:
    """Return the text lines with a ``position`` that increases monotonically within each file.

    The position is the split's byte offset plus the task's row counter. Only a file's last split can share a task
    with others, and a split has fewer lines than bytes, so the position never reaches the next split's offset.
    """
    return text_df.select(
        *named(
            uri="_metadata.file_path",
            split_start="_metadata.file_block_start",
            position=f"_metadata.file_block_start + monotonically_increasing_id() % {_ROWS_PER_TASK}",
            line="value",
        )
    )
