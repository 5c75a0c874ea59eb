"""Parse CSV lines with built-in Spark SQL functions.

Spark's CSV reader binds a schema by position, supports only one null marker, silently repairs malformed
quoting and does not report why a line is invalid. Exports differ in column order and need stricter validation.
"""

import csv
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, inline, struct

from shoptrail.functions import named
from shoptrail.functions.labels import null_if_missing
from shoptrail.schemas import CSV_COLUMNS

# A field is either double-quoted (inner quotes escaped by doubling) or unquoted (no commas and no leading quote).
FIELD_PATTERN = r'("(?:[^"]++|"")*+)"|((?!")[^,]*+)'
VALID_LINE_PATTERN = rf"\A(?:{FIELD_PATTERN})(?:,(?:{FIELD_PATTERN}))*+\z"

DECIMAL_PATTERN = r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?"

# Layout derived from a header: its validity, the field count and the index of each column.
LAYOUT_SCHEMA = {
    "header_ok": "boolean",
    "width": "int",
    **{f"{name}_at": "int" for name in CSV_COLUMNS},
}


def parse_header(line: str) -> tuple[str, ...]:
    """Parse a header into column names. If its quoting is malformed, return the whole line as a single name."""
    try:
        return tuple(next(csv.reader([line], strict=True)))
    except csv.Error:
        return (line,)


def is_valid_header(header: Sequence[str]) -> bool:
    """Return whether the header has each of the nine required columns exactly once. Extra columns are allowed."""
    return all(header.count(name) == 1 for name in CSV_COLUMNS)


def get_header_layout(header: Sequence[str], header_ok: bool) -> tuple:
    """Return the ``LAYOUT_SCHEMA`` values for a header."""
    return (
        header_ok,
        len(header),
        *(header.index(name) if header_ok else None for name in CSV_COLUMNS),
    )


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Parse ``line`` using the ``LAYOUT_SCHEMA`` columns, adding nine typed columns and ``problem`` (null if valid).

    Values are not trimmed, short lines are padded with nulls, and missing-value markers become null. A price
    must be a decimal number with an optional exponent.
    """
    split_df = lines_df.select("*", *named(fields=_split_fields("line")))
    raw_df = split_df.select(
        "*",
        *named(
            **{name: null_if_missing(f"get(fields, {name}_at)") for name in CSV_COLUMNS}
        ),
    )
    cast_exprs = {
        name: _try_cast_value(name, dtype) for name, dtype in CSV_COLUMNS.items()
    }
    cast_error_cases = " ".join(
        f"WHEN {name} IS NOT NULL AND {cast_exprs[name]} IS NULL THEN 'bad_{name}'"
        for name, dtype in CSV_COLUMNS.items()
        if dtype != "string"
    )
    problem_expr = f"""CASE
        WHEN header_ok IS NULL THEN raise_error('A line was read whose header is unknown')
        WHEN NOT header_ok THEN 'unsound_header'
        WHEN fields IS NULL THEN 'broken_quoting'
        WHEN size(fields) > width THEN 'too_many_fields'
        {cast_error_cases} END"""
    # The generator blocks predicate pushdown, which would otherwise split the line again for each predicate.
    return raw_df.select(
        *lines_df.columns,
        inline(array(struct(*named(**cast_exprs, problem=problem_expr)))),
    )


def _split_fields(line_col: str) -> str:
    """Return a SQL expression that splits a line into unquoted fields, or yields null if its quoting is malformed."""
    # Lines never contain a newline, so it is safe as a temporary field delimiter while quotes are stripped.
    # Quoted fields keep their opening quote until inner quotes are unescaped, so unquoted fields are left unchanged.
    delimited = rf"regexp_replace(',' || {line_col}, r',(?:{FIELD_PATTERN})', '\n$1$2')"
    unescaped = rf"""regexp_replace({delimited}, r'((?:\n"|\G)[^"\n]*+")"', '$1')"""
    return rf"""CASE
        WHEN NOT contains({line_col}, '"') THEN split({line_col}, ',')
        WHEN {line_col} RLIKE r'{VALID_LINE_PATTERN}' THEN split(substr(replace({unescaped}, '\n"', '\n'), 2), '\n') END"""


def _try_cast_value(column: str, dtype: str) -> str:
    """Return a SQL expression that strictly casts a string column to ``dtype``, yielding null for invalid values."""
    if dtype == "bigint":
        # The cast accepts only a sign and digits, but it trims whitespace first.
        format_check = (
            f"{column} BETWEEN '+' AND ':' AND right({column}, 1) BETWEEN '0' AND '9'"
        )
    elif dtype == "double":
        format_check = rf"{column} RLIKE r'\A{DECIMAL_PATTERN}\z'"
    else:
        return column
    return f"IF({format_check}, try_cast({column} AS {dtype}), NULL)"
