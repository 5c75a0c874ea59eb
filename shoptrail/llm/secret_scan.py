"""Detect credentials and distinguish live secrets from widely copied examples.

Candidates are found with regular expressions, then grouped by value hash to count distinct repositories and owners
across the corpus. A value shared by many unrelated owners is treated as a documentation example, while a
random-looking value with few owners is probably live. Only built-in Spark functions are used.
"""

import string
from collections.abc import Sequence
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    arrays_zip,
    bool_or,
    call_function,
    col,
    expr,
    greatest,
    inline,
    length,
    lit,
    posexplode,
    regexp_extract_all,
    sha2,
    size,
    split,
    struct,
    substr,
    substring,
    transform,
    when,
    xxhash64,
)

from shoptrail.functions import named
from shoptrail.llm.postings import materialize_for_skew_join
from shoptrail.sources.scratch import save_scratch_table


class SecretPattern(NamedTuple):
    """A regex, the capture group containing the secret value, and the minimum length of that value."""

    pattern: str
    group: int
    min_length: int


# Matches of these patterns are reported regardless of verdict.
BASE_PATTERNS = {
    "assign": SecretPattern(
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    "access": SecretPattern(r"AKIA[A-Z0-9]+", 0, 16),
    "hex": SecretPattern(r"[0-9a-f]{32,}", 0, 32),
}

# Any long token containing a digit is also a candidate, but is reported only if classified as ``owned``.
SECRET_PATTERNS = {
    **BASE_PATTERNS,
    "opaque": SecretPattern(r"(?<![\w+-])(?=[A-Za-z+_-]*+[0-9])[\w+-]{20,}", 0, 20),
}

# Placeholder credentials commonly used in documentation.
PLACEHOLDER_PATTERN = r"(?i)example|sample|dummy|changeme|placeholder|redacted|your|xxxx|12345678|abcdefgh"

# Approximate number of distinct characters in a random value of the minimum length.
MIN_DISTINCT_CHARACTERS = 7

EXAMPLE_OWNERS = 3
EXAMPLE_REPOSITORIES = 5

_ROW_KEY = "unhex(md5(concat(coalesce(string(doc_id), ''), ':', coalesce(text, ''))))"


def find_secrets(
    documents: DataFrame,
    owner_col: str = "source",
    repository_col: str = "text",
    min_example_owners: int = EXAMPLE_OWNERS,
    min_example_repositories: int = EXAMPLE_REPOSITORIES,
) -> DataFrame:
    """Return one row per finding, with its ``verdict`` and the supporting ``n_owners`` and ``n_repositories`` counts.

    ``start``, ``value_start`` and ``end`` are zero-based code point offsets, and ``end`` is exclusive. The value is
    exposed only as ``value_sha256``. The verdict is ``example`` if both thresholds are met, otherwise ``owned`` if the
    value looks random, and ``weak`` if not. By default each distinct text counts as one repository, so copies of a
    leaked document do not turn its secret into an example. Null counts as a distinct owner or repository. Rows with
    the same id (including null) and text share a ``row_key``, and their findings are deduplicated.
    """
    matches = save_scratch_table(
        _find_matches(documents, owner_col, repository_col), "secret-candidates"
    )
    value_counts = matches.where("passes").groupBy("value_sha256")
    value_counts = value_counts.agg(
        *named(
            n_owners="count(DISTINCT owner)",
            n_repositories="count(DISTINCT repository)",
        )
    )

    match_window = Window.partitionBy("row_key", "kind").orderBy("number")
    spans = (
        matches.drop("owner", "repository")
        .distinct()
        .withColumn("end", F.sum("advance").over(match_window))
    )
    is_example = f"n_owners >= {min_example_owners} AND n_repositories >= {min_example_repositories}"
    findings = (
        spans.where("passes")
        .join(materialize_for_skew_join(value_counts), "value_sha256")
        .selectExpr(
            "doc_id",
            "row_key",
            "kind",
            "end - length AS start",
            "end - value_length AS value_start",
            "end",
            "value_sha256",
            "n_owners",
            "n_repositories",
            f"CASE WHEN {is_example} THEN 'example' WHEN looks_live THEN 'owned' ELSE 'weak' END AS verdict",
        )
    )
    is_base = col("kind").isin(*BASE_PATTERNS)
    span_window = Window.partitionBy("row_key", "value_start", "end")
    findings = findings.withColumn("known", bool_or(is_base).over(span_window))
    return findings.where(is_base | expr("verdict = 'owned' AND NOT known")).drop(
        "known"
    )


def _find_matches(
    documents: DataFrame, owner_col: str, repository_col: str
) -> DataFrame:
    """Return all matches of each pattern, with end offsets relative to the previous match's end and no raw text."""
    df = documents.select(
        col("doc_id").cast("bigint"),
        "text",
        xxhash64(owner_col).alias("owner"),
        xxhash64(repository_col).alias("repository"),
    )
    has_match = reduce(
        or_, (col("text").rlike(rule.pattern) for rule in SECRET_PATTERNS.values())
    )
    matches_by_kind = array(
        *(
            _extract_pattern_matches(kind, rule)
            for kind, rule in SECRET_PATTERNS.items()
        )
    )
    key_cols = ["doc_id", "owner", "repository"]
    scanned = df.where(has_match).select(
        *key_cols, expr(_ROW_KEY).alias("row_key"), matches_by_kind.alias("kinds")
    )
    key_cols.append("row_key")
    matches = scanned.select(*key_cols, inline("kinds"))
    matches = matches.select(
        *key_cols, "kind", "min_length", posexplode("matches").alias("number", "found")
    )
    value = col("found.value")
    return matches.where(value.isNotNull()).select(
        *key_cols,
        "kind",
        "number",
        (col("found.gap") + col("found.length")).alias("advance"),
        "found.length",
        length(value).alias("value_length"),
        (length(value) >= col("min_length")).alias("passes"),
        sha2(value, 256).alias("value_sha256"),
        _is_likely_secret(value).alias("looks_live"),
    )


def _extract_pattern_matches(kind: str, rule: SecretPattern) -> Column:
    pattern = lit(rule.pattern)
    matches = arrays_zip(
        transform(split("text", pattern), lambda gap: length(gap)).alias("gap"),
        transform(
            regexp_extract_all("text", pattern, 0), lambda match: length(match)
        ).alias("length"),
        regexp_extract_all("text", pattern, rule.group).alias("value"),
    )
    return struct(
        lit(kind).alias("kind"),
        lit(rule.min_length).alias("min_length"),
        matches.alias("matches"),
    )


def _is_likely_secret(value: Column) -> Column:
    is_key_like = (value.rlike("[0-9]") & value.rlike("[A-Za-z]")) | value.startswith(
        "AKIA"
    )
    n_unused = length(call_function("translate", lit(string.printable), value, lit("")))
    return (
        is_key_like
        & ~value.rlike(PLACEHOLDER_PATTERN)
        & (len(string.printable) - n_unused >= MIN_DISTINCT_CHARACTERS)
    )


def with_findings(
    documents: DataFrame, findings: DataFrame, columns: Sequence[str] = ("*",)
) -> DataFrame:
    """Return each row's ``columns`` as a ``document`` struct, with an unordered array of its ``findings``."""
    findings_by_row = findings.groupBy("row_key")
    findings_by_row = findings_by_row.agg(
        *named(findings="collect_list(struct(kind, start, value_start, end, verdict))")
    )
    keyed = documents.select(
        struct(*columns).alias("document"), expr(_ROW_KEY).alias("row_key")
    )
    joined = keyed.join(materialize_for_skew_join(findings_by_row), "row_key", "left")
    return joined.selectExpr("document", "coalesce(findings, array()) AS findings")


def redact_secrets(
    documents: DataFrame, findings: DataFrame, replacement: str = "[SECRET]"
) -> DataFrame:
    """Replace non-example values with ``replacement``, keeping all rows and columns. Overlapping spans are merged."""
    spans = "array_sort(transform(findings, found -> struct(found.value_start AS start, found.end AS end)))"
    annotated = with_findings(documents, findings.where("verdict != 'example'"))
    text = col("document.text")

    def merge(acc: Column, span: Column) -> Column:
        segment = substring(
            text, acc["end"].cast("int") + 1, (span["start"] - acc["end"]).cast("int")
        )
        parts = when(span["start"] < acc["end"], acc["parts"]).otherwise(
            array_append(acc["parts"], segment)
        )
        return struct(
            parts.alias("parts"), greatest(acc["end"], span["end"]).alias("end")
        )

    def finish(acc: Column) -> Column:
        return array_join(
            array_append(acc["parts"], substr(text, acc["end"].cast("int") + 1)),
            replacement,
        )

    initial = expr("struct(cast(array() AS array<string>) AS parts, 0L AS end)")
    redacted = when(
        size("findings") > 0, aggregate(expr(spans), initial, merge, finish)
    ).otherwise(text)
    return annotated.select(
        col("document").withField("text", redacted).alias("document")
    ).select("document.*")
