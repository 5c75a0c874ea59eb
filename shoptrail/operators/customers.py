"""Customer analytics on clean events, beyond user profiles: interests, sessions, retention and value.

All window functions here run over pre-aggregated rows, such as one per user and month.
"""

from pyspark.sql import DataFrame

from shoptrail.functions import named
from shoptrail.functions.numbers import (
    exact_sum,
    from_ticks,
    double_literal,
    safe_divide,
    ticks,
)
from shoptrail.functions.times import month_number, period
from shoptrail.operators.cleaning import PURCHASE
from shoptrail.operators.quantiles import order_statistics, summarise_groups
from shoptrail.operators.shaping import unpivot_features
from shoptrail.operators.tallies import merged_entropy_expr, merged_mode_expr
from shoptrail.sources.scratch import materialize

RFM_LEVELS = 5


def category_shares(events: DataFrame) -> DataFrame:
    """Compute each top-level category's share of a user's events, and its contribution to their entropy in bits."""
    counts = events.groupBy("user_id", "category_top").agg(*named(events="count(*)"))
    shares = counts.select(
        "*", *named(share="events / sum(events) OVER (PARTITION BY user_id)")
    )
    return shares.select("*", *named(entropy_part="share * log2(1 / share)"))


def activity_calendar(events: DataFrame) -> DataFrame:
    """Return each user's first and last active month, and the number of calendar months spanned, active and idle since."""
    users = materialize(
        events.select("user_id", *named(month_no=month_number()))
        .distinct()
        .groupBy("user_id")
        .agg(
            *named(
                earliest="min(month_no)",
                latest="max(month_no)",
                active_months="int(count(*))",
            )
        )
    )
    return users.withColumn("now", users.selectExpr("max(latest)").scalar()).select(
        "user_id",
        *named(
            first_period=period("earliest"),
            last_period=period("latest"),
            span_months="greatest(latest - earliest, 1)",
            active_months="active_months",
            idle_months="now - latest",
        ),
    )


def returning_users(events: DataFrame) -> DataFrame:
    """Summarise the source files each user appears in, flagging users in more than one as returning."""
    per_file = events.groupBy("user_id", "file_idx").agg(*named(events="count(*)"))
    return per_file.groupBy("user_id").agg(
        *named(
            is_returning="count(*) > 1",
            files="int(count(*))",
            first_file="min(file_idx)",
            last_file="max(file_idx)",
            events="sum(events)",
        )
    )


def monthly_retention(events: DataFrame) -> DataFrame:
    """Compute monthly active users, retention and revenue per cohort, grouping users by their first active month."""
    activity = (
        events.groupBy("user_id", *named(month_no=month_number()))
        .agg(*named(revenue=exact_sum("price")))
        .select("*", *named(first_month="min(month_no) OVER (PARTITION BY user_id)"))
        .groupBy("first_month", "month_no")
        .agg(*named(active_users="count(*)", revenue=exact_sum("revenue")))
    )
    cohort_users = (
        "first(active_users) OVER (PARTITION BY first_month ORDER BY month_no)"
    )
    return activity.select(
        *named(
            cohort=period("first_month"),
            months_since="month_no - first_month",
            cohort_users=cohort_users,
            active_users="active_users",
            retention=f"active_users / {cohort_users}",
            revenue="revenue",
        )
    )


def rfm_scores(purchases: DataFrame, levels: int = RFM_LEVELS) -> DataFrame:
    """Score each buyer's recency, frequency and monetary value from 1 to ``levels``. Requires the ``event_at`` column.

    A score is 1 plus the floor of ``levels`` times the fraction of buyers who rank strictly lower. That floor
    equals the number of quantile cutoffs below the buyer's value, so no global sort is needed.
    """
    measures = {
        "last_day": "max(unix_date(date(event_at)))",
        "frequency": "count(*)",
        "monetary": from_ticks(f"sum({ticks('price')})", 2),
    }
    buyers = materialize(purchases.groupBy("user_id").agg(*named(**measures)))
    values = unpivot_features(buyers, list(measures))
    summaries = summarise_groups(values)
    ranks = {
        group: [(level * summary.count - 1) // levels for level in range(1, levels)]
        for group, summary in summaries.items()
    }
    cutoffs = order_statistics(values, summaries, ranks)

    def score_expr(measure: str) -> str:
        return " + ".join(
            [
                "1",
                *(
                    f"int({measure} > {double_literal(cutoff)})"
                    for cutoff in cutoffs.get((measure,), [])
                ),
            ]
        )

    as_of_day = int(summaries[("last_day",)].high) if summaries else 0
    return buyers.select(
        "user_id",
        *named(recency_days=f"{as_of_day} - last_day"),
        "frequency",
        "monetary",
        *named(
            r_score=score_expr("last_day"),
            f_score=score_expr("frequency"),
            m_score=score_expr("monetary"),
        ),
    )


def session_profiles(events: DataFrame) -> DataFrame:
    """Return one row per user and session with its duration, value, diversity, top brand and purchases.

    Requires the columns ``user_session``, ``event_type`` and ``event_at``. Events are pre-aggregated by session, brand
    and category, so a session of any length collects only one partial aggregate per group, plus its product ids.
    """
    session_keys = ["user_id", "user_session"]
    measures = named(
        events="count(*)",
        first_seq="min(event_seq)",
        purchases=f"count_if(event_type = '{PURCHASE}')",
        ticks=f"sum({ticks('price')})",
        started="min(event_at)",
        ended="max(event_at)",
        products="collect_set(product_id)",
    )
    partials = (
        events.where("user_session != ''")
        .groupBy(*session_keys, "brand", "category_top")
        .agg(*measures)
    )
    return partials.groupBy(session_keys).agg(
        *named(
            start_time="string(min(started))",
            duration_seconds="bigint(CAST(max(ended) - min(started) AS interval second))",
            events="sum(events)",
            purchases="sum(purchases)",
            total_value=from_ticks("sum(ticks)"),
            unique_products="bigint(size(array_distinct(flatten(collect_list(products)))))",
            entropy_cat=merged_entropy_expr("category_top"),
            top_brand=merged_mode_expr("brand"),
        )
    )


def category_conversion(events: DataFrame) -> DataFrame:
    """Count users in the view, cart and purchase funnel per top-level category, with the share of viewers who buy.

    Requires the ``event_type`` column.
    """
    steps = {"viewed": "view", "carted": "cart", "bought": PURCHASE}
    flags = named(
        **{
            step: f"bool_or(event_type = '{event_type}')"
            for step, event_type in steps.items()
        }
    )
    funnel = named(
        viewers="count_if(viewed)",
        cart_users="count_if(carted)",
        buyers="count_if(bought)",
        converted="count_if(viewed AND bought)",
    )
    categories = (
        events.groupBy("category_top", "user_id")
        .agg(*flags)
        .groupBy("category_top")
        .agg(*funnel)
    )
    return categories.select(
        "*", *named(conversion=safe_divide("converted", "viewers"))
    )
