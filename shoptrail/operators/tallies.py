"""Mode and entropy per user or visit, computed without shuffling all of a user's events to one task.

The first aggregation counts events per entity (user, visit) and value of a *facet* (brand, hour, ...),
partitioned by both entity and value. The second reduces those counts to one row per entity. Both use map-side
partial aggregation, so the cost of a hot key such as a crawler is bounded by its number of distinct values.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from shoptrail.functions import named


def count_by_facet(
    events: DataFrame, keys: Sequence[str], facets: Sequence[str], **measures: str
) -> DataFrame:
    """Aggregate events to one row per key, facet and value, with the other facet columns set to null.

    Each row has the event count (``events``) and lowest sequence number (``first_seq``). Every facet covers all of a
    key's events, so additional ``measures`` are computed only for the first facet; their inputs are null for the rest.
    """
    facet_idx_by_column = {
        name: facets.index(name) if name in facets else 0
        for name in events.drop(*keys, "event_seq").columns
    }
    exploded_df = events.selectExpr(
        "*", f"explode(sequence(0, {len(facets) - 1})) AS facet"
    )
    masked_cols = named(
        **{
            name: f"IF(facet = {facet_idx}, `{name}`, NULL)"
            for name, facet_idx in facet_idx_by_column.items()
        }
    )
    grouped = exploded_df.select(*keys, "event_seq", *masked_cols).groupBy(
        *keys, *facets
    )
    return grouped.agg(
        *named(events="count(*)", first_seq="min(event_seq)", **measures)
    )


def within(facet: str, measure: str) -> str:
    """Build an expression that evaluates to ``measure`` on the rows of ``facet`` and to null elsewhere."""
    return f"IF({facet} IS NULL, NULL, {measure})"


def mode_expr(facet: str) -> str:
    """Build an aggregate expression for the facet's most frequent value, breaking ties by first occurrence."""
    return f"min_by({facet}, {within(facet, 'struct(-events, first_seq)')})"


def merged_mode_expr(facet: str) -> str:
    """Build an aggregate expression like :func:`mode_expr`, merging partial ``events`` counts per value."""
    partial_counts = (
        f"sort_array(collect_list(struct({facet} AS value, first_seq, events)))"
    )
    initial_state = "struct(0L AS standing, 0L AS first_seq, string(NULL) AS value)"
    current_run = """IF(seen.run.value = part.value,
        struct(seen.run.standing - part.events AS standing, seen.run.first_seq AS first_seq, part.value AS value),
        struct(-part.events AS standing, part.first_seq AS first_seq, part.value AS value))"""
    best_run = "least(seen.best, seen.run)"
    merge = f"(seen, part) -> struct({current_run} AS run, {best_run} AS best)"
    return f"aggregate({partial_counts}, struct({initial_state} AS run, {initial_state} AS best), {merge}, seen -> {best_run}.value)"


def merged_entropy_expr(facet: str) -> str:
    """Build an aggregate expression for the facet's Shannon entropy in bits, merging partial ``events`` counts per value."""
    partial_counts = f"sort_array(collect_list(struct({facet} AS value, events)))"
    initial_state = "struct(string(NULL) AS value, 0L AS events, 0D AS weight)"
    weighted_log_sum = "(seen.weight + seen.events * log2(greatest(seen.events, 1)))"
    merge = f"""(seen, part) -> IF(seen.value = part.value,
        struct(part.value AS value, seen.events + part.events AS events, seen.weight AS weight),
        struct(part.value AS value, part.events AS events, {weighted_log_sum} AS weight))"""
    finish = f"seen -> IF(seen.events < sum(events), log2(sum(events)) - {weighted_log_sum} / sum(events), 0D)"
    return f"aggregate({partial_counts}, {initial_state}, {merge}, {finish})"
