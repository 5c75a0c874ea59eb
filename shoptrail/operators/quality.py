"""Data quality metrics and line count reconciliation for source files."""

from pyspark.sql import DataFrame

from shoptrail.functions import named
from shoptrail.functions.labels import UNKNOWN, unknown_if_missing, top_category
from shoptrail.functions.times import month_number, utc_date
from shoptrail.operators.cleaning import IS_CLEAN
from shoptrail.schemas import CSV_COLUMNS
from shoptrail.sources.event_files import FIRST_MONTH


def quality_by_file(
    raw: DataFrame, first_month: tuple[int, int] = FIRST_MONTH
) -> DataFrame:
    """Count each source file's duplicate rows, clean rows, and clean rows that are late or have unknown labels.

    A duplicate matches an earlier row of any file in all nine raw columns. A late row is dated before its file's
    month, which is ``file_idx`` months after ``first_month``, given as ``(year, month)``.
    """
    file_month = f"{month_number(*map(str, first_month))} + file_idx"
    conditions = {
        "raw_rows": "true",
        "clean_rows": "clean",
        "unknown_brand_rows": f"clean AND {unknown_if_missing('brand')} = '{UNKNOWN}'",
        "unknown_category_rows": f"clean AND {top_category(unknown_if_missing('category_code'))} = '{UNKNOWN}'",
        "late_rows": f"{month_number('year(day)', 'month(day)')} < {file_month}",
    }
    with_date = raw.select(
        "*", *named(clean=IS_CLEAN, day=f"IF(clean, {utc_date('event_time')}, NULL)")
    )
    flagged = with_date.select(
        "event_seq", "file_idx", *CSV_COLUMNS, *named(**conditions, holder="file_idx")
    )

    # Grouping sets aggregate by file and by content in one scan. Counting first occurrences, instead of assigning
    # row numbers to duplicates, allows map-side deduplication.
    groups = flagged.groupingSets(
        [["file_idx"], list(CSV_COLUMNS)], "file_idx", *CSV_COLUMNS
    ).agg(
        *named(by_content="grouping(file_idx) = 1", holder="min_by(holder, event_seq)"),
        *named(**{name: f"count_if({name})" for name in conditions}),
    )
    total_exprs = {
        name: f"sum({name}) FILTER (WHERE NOT by_content)" for name in conditions
    }
    stats = groups.groupBy("holder").agg(
        *named(**total_exprs, original_rows="count_if(by_content)")
    )
    _, *clean_cols = conditions
    return stats.selectExpr(
        "holder AS file_idx",
        "raw_rows",
        "raw_rows - original_rows AS repeated_rows",
        *clean_cols,
    )


def build_line_audit(lines: DataFrame) -> DataFrame:
    """Aggregate parsed CSV lines into an audit table in a single pass.

    Readable lines are counted per file and value of ``clean``. Each unreadable line keeps its own row.
    """
    error_detail_exprs = {
        name: f"IF(problem IS NULL, NULL, {name})"
        for name in ("event_seq", "header_split", "line")
    }
    audit_rows = lines.select(
        "folder",
        "path",
        "problem",
        *named(clean=f"{IS_CLEAN} IS TRUE", **error_detail_exprs),
    )
    return audit_rows.groupBy(*audit_rows.columns).agg(*named(lines="count(*)"))


def unreadable_lines(line_audit: DataFrame) -> DataFrame:
    """Return the unreadable data lines from :func:`build_line_audit`, with their raw text and failure ``reason``."""
    parse_failures = line_audit.where("problem IS NOT NULL")
    headers = (
        parse_failures.where("header_split IS NOT NULL")
        .groupBy("header_split")
        .agg(*named(event_seq="min(event_seq)"))
    )
    return parse_failures.join(headers, "event_seq", "left_anti").selectExpr(
        "folder", "path", "event_seq", "problem AS reason", "line"
    )


def reconcile_line_counts(
    files: DataFrame, line_audit: DataFrame, unreadable: DataFrame
) -> DataFrame:
    """Break down each file's data line count into unreadable lines, rows dropped by cleaning, and clean rows."""
    file_keys = ["folder", "path"]
    readable_counts = (
        line_audit.where("problem IS NULL")
        .groupBy(file_keys)
        .agg(
            *named(
                dropped_rows="sum(IF(clean, 0, lines))",
                clean_rows="sum(IF(clean, lines, 0))",
            )
        )
    )
    count_cols = ("unreadable_lines", "dropped_rows", "clean_rows")
    return (
        files.join(readable_counts, file_keys, "left")
        .join(
            unreadable.groupBy(file_keys).agg(*named(unreadable_lines="count(*)")),
            file_keys,
            "left",
        )
        .fillna(0, count_cols)
        .selectExpr(
            *file_keys,
            "header_ok",
            f"{' + '.join(count_cols)} AS data_lines",
            *count_cols,
        )
    )
