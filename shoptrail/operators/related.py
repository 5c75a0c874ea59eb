"""Related products, ranked by the cosine similarity of the sets of sessions (visits) in which they appear.

Co-occurrences in regular sessions are counted pairwise. A long session, such as a crawler's, would generate too many
pairs, so products with identical sets of long sessions are grouped under one ``circle`` key. Long sessions are counted
once per group, and only products that could reach the top N on those counts alone are joined back to its members.

Pairs far outnumber events, so product totals are joined before pairing. Pairs are then shuffled once, to the task
that both counts and ranks them. Only pairs where both products appear in long sessions need further shuffles.
"""

from pyspark.sql import DataFrame

from shoptrail.functions import named
from shoptrail.functions.numbers import round_half_even
from shoptrail.operators.shaping import top_n_per_group
from shoptrail.operators.skew import ROWS_PER_LANE, salted_join
from shoptrail.sources.scratch import materialize, save_scratch_table

RELATED = 10
LONG_VISIT = 256
PAIRS_PER_TASK = 1_500_000

_VISIT = ["user_id", "user_session"]
_PAIR = ["product_id", "visits", "related_id", "related_visits"]
_SIMILARITY = "shared_visits / sqrt(double(visits) * related_visits)"
_ORDER = [f"-{round_half_even(_SIMILARITY, 9)}", "related_id"]


def related_products(
    events: DataFrame, count: int = RELATED, long_visit: int = LONG_VISIT
) -> DataFrame:
    """Return each product's most similar products among those sharing a session with it. Requires ``user_session``.

    Similarities are compared at nine decimals, with ties broken by lowest id. Results are exact for any ``long_visit``.
    """
    occurrences = events.where("user_session != '' AND product_id IS NOT NULL")
    baskets = occurrences.groupBy(_VISIT).agg(*named(basket="collect_set(product_id)"))
    baskets = save_scratch_table(
        baskets.selectExpr("monotonically_increasing_id() AS visit", "basket"),
        "baskets",
    )
    occurrences = baskets.selectExpr("visit", "size(basket) - 1 AS others", "basket")
    occurrences = occurrences.selectExpr(
        "visit",
        "others",
        f"others >= {long_visit} AS is_long",
        "explode(basket) AS product_id",
    )
    measures = named(
        visits="count(*)",
        pairs="sum(IF(is_long, 0, others))",
        in_circle="bool_or(is_long)",
    )
    totals = materialize(occurrences.groupBy("product_id").agg(*measures))
    num_pairs, has_long_sessions = totals.selectExpr(
        "coalesce(sum(pairs), 0)", "bool_or(in_circle)"
    ).first()
    num_partitions = max(
        events.sparkSession.sparkContext.defaultParallelism, num_pairs // PAIRS_PER_TASK
    )

    items = salted_join(
        occurrences.where("others > 0 AND NOT is_long").select("visit", "product_id"),
        totals,
        "product_id",
    )
    item_expr = (
        f"struct(product_id, visits, in_circle, ceil(pairs / {ROWS_PER_LANE}) AS lanes)"
    )
    baskets = (
        items.repartition(num_partitions, "visit")
        .groupBy("visit")
        .agg(*named(basket=f"collect_list({item_expr})"))
    )
    pairs = (
        _generate_product_pairs(baskets)
        .where("NOT in_circles")
        .select(*_PAIR, "lane")
        .repartition(num_partitions, "product_id", "lane")
    )
    pair_counts = (
        pairs.groupBy(*_PAIR, "lane").agg(*named(shared_visits="count(*)")).drop("lane")
    )
    if has_long_sessions:
        member_pairs = _generate_product_pairs(
            baskets.selectExpr("filter(basket, item -> item.in_circle) AS basket")
        )
        long_session_items = materialize(
            occurrences.where("is_long").select("visit", "product_id")
        )
        pair_counts = pair_counts.union(
            _add_long_session_counts(
                member_pairs,
                long_session_items,
                totals.select("product_id", "visits"),
                count,
            )
        )

    ranked = top_n_per_group(pair_counts, ["product_id"], count, _ORDER, "related_rank")
    return ranked.select(
        "product_id",
        "related_rank",
        "related_id",
        "shared_visits",
        *named(similarity=_SIMILARITY),
    )


def _generate_product_pairs(baskets: DataFrame) -> DataFrame:
    """Return one row per basket and ordered product pair. ``lane`` is a salt that spreads a popular product's pairs."""
    pairs = baskets.selectExpr("basket", "explode(basket) AS own").selectExpr(
        "own.*", "explode(basket) AS other"
    )
    return pairs.where("product_id != other.product_id").select(
        "product_id",
        "visits",
        *named(
            related_id="other.product_id",
            related_visits="other.visits",
            lane="pmod(xxhash64(other.product_id), lanes)",
            in_circles="in_circle AND other.in_circle",
        ),
    )


def _add_long_session_counts(
    pairs: DataFrame, session_items: DataFrame, totals: DataFrame, count: int
) -> DataFrame:
    digest = ", ".join(f"bit_xor(xxhash64({seed}, visit))" for seed in (1, 2))
    members = materialize(
        session_items.groupBy("product_id").agg(
            *named(circle=f"concat_ws(':', {digest})")
        )
    )
    representatives = (
        members.groupBy("circle")
        .agg(*named(product_id="min(product_id)"))
        .join(session_items, "product_id")
    )

    cooccurrences = salted_join(
        session_items, representatives.select("circle", "visit"), "visit"
    )
    shared_counts = cooccurrences.groupBy(
        "circle", *named(related_id="product_id")
    ).agg(*named(shared_visits="count(*)"))
    shared_counts = materialize(shared_counts)

    # Keep count + 1 candidates, since each product is a candidate for its own group and self-pairs are dropped.
    candidates = shared_counts.join(
        totals.toDF("related_id", "related_visits"), "related_id"
    )
    candidates = top_n_per_group(
        candidates,
        ["circle", "shared_visits", "related_visits"],
        count + 1,
        ["related_id"],
        "tie",
    )
    member_totals = members.join(totals, "product_id")
    top_candidates = (
        member_totals.select("circle", "visits").distinct().join(candidates, "circle")
    )
    top_candidates = top_n_per_group(
        top_candidates, ["circle", "visits"], count + 1, _ORDER, "place"
    )
    candidate_pairs = member_totals.join(top_candidates, ["circle", "visits"]).where(
        "product_id != related_id"
    )

    pair_counts = (
        pairs.selectExpr(*_PAIR, "1L AS times")
        .union(candidate_pairs.selectExpr(*_PAIR, "0L"))
        .groupBy(_PAIR)
    )
    pair_counts = pair_counts.agg(*named(short_visits="sum(times)")).join(
        members, "product_id"
    )
    pair_counts = pair_counts.join(shared_counts, ["circle", "related_id"], "left")
    return pair_counts.selectExpr(
        *_PAIR, "short_visits + coalesce(shared_visits, 0) AS shared_visits"
    )
