"""SQL expressions for text labels: missing values, categories, price buckets and segment names."""

from shoptrail import defaults

# Placeholder strings that represent missing values in exports.
NULL_MARKERS = ("", "NA", "N/A", "NULL", "null", "NaN", "nan")

UNKNOWN = "unknown"

# Bucket labels in ascending price order.
PRICE_BUCKETS = ("low", "mid", "high")


def null_if_missing(text: str) -> str:
    """Replace null markers with null, leaving other values unchanged."""
    markers = ", ".join(f"'{marker}'" for marker in NULL_MARKERS)
    return f"IF({text} IN ({markers}), NULL, {text})"


def unknown_if_missing(text: str) -> str:
    """Replace nulls and null markers with ``unknown``, leaving other values unchanged."""
    return f"coalesce({null_if_missing(text)}, '{UNKNOWN}')"


def top_category(code: str) -> str:
    """Extract the top level of a dot-separated category path."""
    return f"substring_index({code}, '.', 1)"


def price_bucket(
    price: str, edges: tuple[float, float] = defaults.PRICE_BUCKET_EDGES
) -> str:
    """Assign a price to its bucket. Upper bounds are inclusive."""
    *lower_buckets, top_bucket = PRICE_BUCKETS
    cases = " ".join(
        f"WHEN {price} <= {edge} THEN '{name}'"
        for name, edge in zip(lower_buckets, edges, strict=True)
    )
    return f"CASE {cases} ELSE '{top_bucket}' END"


def segment_name(segment: str = "segment") -> str:
    """Format a segment's display name for charts."""
    return f"concat('Seg ', {segment})"
