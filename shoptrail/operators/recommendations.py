"""User-based collaborative filtering: recommend products bought by similar users, and backtest the results."""

from functools import reduce
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, struct, to_json, xxhash64

from shoptrail.functions import named
from shoptrail.functions.numbers import safe_divide, round_half_even
from shoptrail.operators.shaping import (
    add_row_numbers,
    top_n_per_group,
    fill_missing_groups,
)
from shoptrail.operators.skew import salted_join
from shoptrail.session import run_concurrently
from shoptrail.sources.scratch import materialize
from shoptrail.sources.tables import create_local_table

RECOMMENDATIONS = 5

# Purchases of users with more distinct products than this are never replicated to the neighbour lists they appear in.
HEAVY_BUYER_THRESHOLD = 64


def _distinct_purchases(purchases: DataFrame) -> DataFrame:
    return (
        purchases.where("product_id IS NOT NULL")
        .select("user_id", "product_id")
        .distinct()
    )


def recommend(
    knn_lists: DataFrame,
    purchases: DataFrame,
    count: int = RECOMMENDATIONS,
    heavy_buyer: int = HEAVY_BUYER_THRESHOLD,
) -> DataFrame:
    """Return each user's top products among those that their neighbours bought and they did not.

    ``knn_lists`` comes from :func:`shoptrail.operators.neighbours.neighbour_lists`. A product's ``score`` sums the
    positive similarities of its ``supporters``, the neighbours who bought it. Scores are compared at six
    decimal places, with ties broken by lowest product id.

    Products are ranked once per ``audience``: either the regular users sharing a neighbour list, or one heavy buyer,
    identified by ``owner``. A user who has bought n products needs only the top ``count + n`` of that ranking.
    """
    spark = knn_lists.sparkSession
    keyed = knn_lists.selectExpr("users[0] AS list_id", "*")
    user_items, knn_lists = run_concurrently(
        spark,
        lambda: materialize(_distinct_purchases(purchases)),
        lambda: materialize(keyed),
    )
    item_counts = materialize(
        user_items.groupBy("user_id").agg(
            *named(owned="int(count(*))", heavy=f"count(*) > {heavy_buyer}")
        )
    )

    user_cols = named(
        owner="IF(heavy, user_id, NULL)", depth=f"{count} + IF(NOT heavy, owned, 0)"
    )
    users = knn_lists.selectExpr(
        "list_id", "neighbours", "explode(users) AS user_id"
    ).join(item_counts, "user_id", "left")
    agg_exprs = named(
        audience="min(user_id)",
        users="collect_list(struct(user_id, depth))",
        depth="max(depth)",
    )
    audiences = materialize(
        users.select("*", *user_cols)
        .groupBy("list_id", "neighbours", "owner")
        .agg(*agg_exprs)
    )
    neighbours = audiences.selectExpr(
        "audience", "owner", "depth", "inline(neighbours)"
    ).where("similarity > 0")
    neighbours = materialize(
        salted_join(neighbours, item_counts.drop("owned"), "user_id")
    )

    scores = find_candidate_supporters(
        neighbours, user_items, count + heavy_buyer
    ).groupBy("audience", "owner", "product_id")
    scores = scores.agg(*named(score="sum(similarity)", supporters="int(count(*))"))
    sort_order = [f"-{round_half_even('score', 6)}", "product_id"]
    ranking = top_n_per_group(
        _exclude_purchased(scores, user_items),
        ["audience"],
        count + heavy_buyer,
        sort_order,
        "position",
    )
    user_positions = audiences.selectExpr("audience", "inline(users)")
    user_positions = user_positions.selectExpr(
        "*", "explode(sequence(1, depth)) AS position"
    )
    top_products = _top_unpurchased_products(
        user_positions.join(ranking, ["audience", "position"]), user_items, count
    )
    return top_products.select(
        "user_id", "product_rank", "product_id", "score", "supporters"
    )


def find_candidate_supporters(
    neighbours: DataFrame, user_items: DataFrame, max_depth: int
) -> DataFrame:
    """Return one row per audience, product that could rank within its ``depth``, and neighbour who bought it.

    Products bought only by the same heavy buyers tie in score, so only the lowest ids can qualify. These are found
    once per ``circle``, a distinct set of heavy-buyer neighbours. A semi join then adds the heavy buyers' support.
    """
    columns = ["audience", "owner", "product_id", "similarity"]
    regular_support = salted_join(
        neighbours.where("NOT heavy"), user_items, "user_id"
    ).select(columns)
    if (heavy_buyers := neighbours.where("heavy")).isEmpty():
        return regular_support

    buyer_sets = heavy_buyers.groupBy("audience", "owner", "depth").agg(
        *named(buyers="sort_array(collect_list(user_id))")
    )
    buyer_sets = buyer_sets.withColumn("circle", to_json(struct("owner", "buyers")))
    buyers = (
        buyer_sets.select("circle", "owner", "buyers")
        .distinct()
        .selectExpr("*", "explode(buyers) AS user_id")
    )
    item_buyers = salted_join(user_items, buyers, "user_id").groupBy(
        "circle", "owner", "product_id"
    )
    item_buyers = _exclude_purchased(
        item_buyers.agg(*named(holders="sort_array(collect_list(user_id))")), user_items
    )
    top_products = top_n_per_group(
        item_buyers, ["circle", "holders"], max_depth, ["product_id"], "place"
    )
    heavy_candidates = buyer_sets.selectExpr(
        "audience", "circle", "explode(sequence(1, depth)) AS place"
    )
    heavy_candidates = heavy_candidates.join(top_products, ["circle", "place"]).select(
        "audience", "product_id"
    )

    candidates = (
        heavy_candidates.union(regular_support.select("audience", "product_id"))
        .distinct()
        .join(heavy_buyers, "audience")
    )
    return regular_support.union(
        candidates.join(user_items, ["user_id", "product_id"], "left_semi").select(
            columns
        )
    )


def _exclude_purchased(df: DataFrame, user_items: DataFrame) -> DataFrame:
    """Drop rows whose ``owner`` has already bought the product. Rows with a null ``owner`` are kept."""
    # Null owners would all shuffle to one partition per product, so salt their join key to avoid skew.
    keyed = df.withColumn("holder", coalesce("owner", xxhash64(df.columns[0])))
    purchased = user_items.selectExpr(
        "user_id AS holder", "product_id", "true AS has_it"
    )
    joined = keyed.join(purchased, ["holder", "product_id"], "left")
    return joined.where("owner IS NULL OR has_it IS NULL").select(df.columns)


def _top_unpurchased_products(
    candidates: DataFrame, user_items: DataFrame, count: int
) -> DataFrame:
    unpurchased = candidates.join(user_items, ["user_id", "product_id"], "left_anti")
    return top_n_per_group(
        unpurchased, ["user_id"], count, ["position"], "product_rank"
    )


def recommend_best_sellers(
    users: DataFrame, purchases: DataFrame, count: int = RECOMMENDATIONS
) -> DataFrame:
    """Recommend the products with the most buyers to each given user, excluding products they already bought."""
    user_items = materialize(_distinct_purchases(purchases))
    ranking = add_row_numbers(
        user_items.groupBy("product_id").count(), ["-count", "product_id"], "position"
    )
    item_counts = users.join(
        user_items.groupBy("user_id").agg(*named(owned="count(*)")), "user_id", "left"
    )
    user_positions = item_counts.selectExpr(
        "user_id", f"explode(sequence(1, {count} + coalesce(owned, 0))) AS position"
    )
    candidates = salted_join(user_positions, ranking, "position")
    return _top_unpurchased_products(candidates, user_items, count).select(
        "user_id", "product_rank", "product_id"
    )


def backtest(
    knn_lists: DataFrame,
    history: DataFrame,
    holdout: DataFrame,
    count: int = RECOMMENDATIONS,
) -> DataFrame:
    """Compute ``holdout`` hit rates for :func:`recommend` and :func:`recommend_best_sellers`, given ``history``.

    Returns one row per ``method`` and cutoff ``k``, over users in ``knn_lists`` who later bought a product new to them.
    """
    knn_lists = materialize(knn_lists)
    history = materialize(_distinct_purchases(history))
    targets = _distinct_purchases(holdout).join(
        history, ["user_id", "product_id"], "left_anti"
    )
    targets = materialize(
        targets.join(
            knn_lists.selectExpr("explode(users) AS user_id"), "user_id", "left_semi"
        )
    )
    eval_users = targets.select("user_id").distinct()

    methods = {
        "neighbours": recommend(knn_lists, history, count),
        "popular": recommend_best_sellers(eval_users, history, count),
    }
    select_exprs = [
        "user_id",
        "product_id",
        f"explode(sequence(product_rank, {count})) AS k",
    ]
    predictions = [
        df.selectExpr(f"'{name}' AS method", *select_exprs)
        for name, df in methods.items()
    ]
    hits = targets.selectExpr("*", "user_id AS hit")
    joined = (
        reduce(DataFrame.union, predictions)
        .join(eval_users, "user_id")
        .join(hits, ["user_id", "product_id"], "left")
    )
    counts = {
        "recommended": "count(*)",
        "hits": "count(hit)",
        "hit_users": "count(DISTINCT hit)",
    }
    all_groups = create_local_table(
        knn_lists.sparkSession,
        product(methods, range(1, count + 1)),
        {"method": "string", "k": "int"},
    )
    totals = fill_missing_groups(
        joined.groupBy("method", "k").agg(*named(**counts)), all_groups
    )
    num_users = f"{eval_users.count()}L"
    return totals.select(
        "method",
        "k",
        *named(users=num_users),
        *counts,
        *named(hit_rate=safe_divide("hit_users", num_users)),
    )
