"""DuckDB reference queries for :mod:`shoptrail.queries.users`."""

from shoptrail.queries.events_sql import WITH_EVENTS


def _profiles_sql(group_keys: str, condition: str = "true") -> str:
    return f"""{WITH_EVENTS},
counted AS (
    SELECT *, count(*) OVER (PARTITION BY {group_keys}, brand) AS same_brand,
        count(*) OVER (PARTITION BY {group_keys}, hour) AS same_hour,
        count(*) OVER (PARTITION BY {group_keys}, price_bucket) AS same_bucket
    FROM clean WHERE {condition})
SELECT {group_keys}, count(*) AS frequency, round(sum(amount), 4)::DOUBLE AS total_spend,
    round_even(sum(amount) * 10000 / count(*), 0) / 10000 AS avg_price,
    round(coalesce(stddev_samp(price), 0), 4) AS std_price,
    round(min(price), 4) AS min_price, round(max(price), 4) AS max_price,
    max(month) AS last_month, greatest(max(month) - min(month), 1) AS span_months,
    round_even(entropy(category_top) * 10000, 0) / 10000 AS entropy_cat,
    first(brand ORDER BY same_brand DESC, event_seq) AS top_brand,
    round_even(max(same_brand) * 10000 / count(*), 0) / 10000 AS brand_loyalty,
    first(hour ORDER BY same_hour DESC, event_seq) AS peak_hour,
    round_even(count(*) FILTER (dow IN (5, 6)) * 10000 / count(*), 0) / 10000 AS weekend_ratio,
    first(price_bucket ORDER BY same_bucket DESC, event_seq) AS dominant_bucket
FROM counted GROUP BY {group_keys}"""


def merge_features_sql(order_col: str) -> str:
    """Build the SQL aggregate expressions that merge a user's profiles, ordered by ``order_col``."""
    return f"""sum(frequency)::BIGINT AS frequency, sum(total_spend) AS total_spend,
    avg(avg_price) AS avg_price, avg(std_price) AS std_price,
    min(min_price) AS min_price, max(max_price) AS max_price,
    max(last_month) AS last_month, max(span_months) AS span_months, avg(entropy_cat) AS entropy_cat,
    first(top_brand ORDER BY frequency DESC NULLS LAST, {order_col}) AS top_brand,
    avg(brand_loyalty) AS brand_loyalty,
    first(peak_hour ORDER BY peak_hour IS NULL, {order_col}) AS peak_hour, avg(weekend_ratio) AS weekend_ratio,
    first(dominant_bucket ORDER BY frequency DESC NULLS LAST, {order_col}) AS dominant_bucket"""


USER_FEATURES = _profiles_sql("user_id")

USER_FEATURES_BY_FILE = _profiles_sql("file_idx, user_id")

BUYER_FEATURES = _profiles_sql("user_id", "event_type = 'purchase'")

MERGED_FILE_PROFILES = f"""
SELECT user_id, {merge_features_sql("file_idx")} FROM ({USER_FEATURES_BY_FILE}) GROUP BY user_id"""

SPLIT_RETURNING_USERS = f"""{WITH_EVENTS}
SELECT user_id, count(DISTINCT file_idx) > 1 AS is_returning, count(DISTINCT file_idx)::INT AS files,
    min(file_idx) AS first_file, max(file_idx) AS last_file, count(*) AS events
FROM clean GROUP BY user_id"""

PROFILE_MERGE_DRIFT = f"""
WITH features AS (
    SELECT unnest(range(9)) AS place, unnest(['avg_price', 'std_price', 'entropy_cat', 'brand_loyalty',
        'weekend_ratio', 'span_months', 'peak_hour', 'top_brand', 'dominant_bucket']) AS feature),
gaps AS (
    SELECT unnest(range(9)) AS place, abs(unnest([m.avg_price - e.avg_price, m.std_price - e.std_price,
        m.entropy_cat - e.entropy_cat, m.brand_loyalty - e.brand_loyalty, m.weekend_ratio - e.weekend_ratio,
        m.span_months - e.span_months, (m.peak_hour <> e.peak_hour)::INT, (m.top_brand <> e.top_brand)::INT,
        (m.dominant_bucket <> e.dominant_bucket)::INT])) AS gap
    FROM ({MERGED_FILE_PROFILES}) AS m JOIN ({USER_FEATURES}) AS e USING (user_id)
    JOIN ({SPLIT_RETURNING_USERS}) USING (user_id)
    WHERE is_returning)
SELECT feature, count(gap) AS users, coalesce(avg(gap), 0) AS mean_gap, coalesce(max(gap), 0) AS max_gap
FROM features LEFT JOIN gaps USING (place) GROUP BY feature"""

USER_CATEGORY_SHARE = f"""{WITH_EVENTS}
SELECT user_id, category_top, count(*) AS events,
    count(*) / sum(count(*)) OVER (PARTITION BY user_id) AS share, share * log2(1 / share) AS entropy_part
FROM clean GROUP BY user_id, category_top"""

USER_ACTIVITY_CALENDAR = f"""{WITH_EVENTS}
SELECT user_id, min(period) AS first_period, max(period) AS last_period,
    greatest(date_diff('month', min(month_start), max(month_start)), 1)::INT AS span_months,
    count(DISTINCT period)::INT AS active_months,
    date_diff('month', max(month_start), (SELECT max(month_start) FROM clean))::INT AS idle_months
FROM clean GROUP BY user_id"""

MONTHLY_RETENTION = f"""{WITH_EVENTS},
users AS (
    SELECT user_id, min(period) AS cohort, min(month_start) AS joined,
        count(*) OVER (PARTITION BY min(period)) AS cohort_users
    FROM clean GROUP BY user_id)
SELECT cohort, date_diff('month', joined, month_start)::INT AS months_since, cohort_users,
    count(DISTINCT user_id) AS active_users, active_users / cohort_users AS retention,
    sum(amount)::DOUBLE AS revenue
FROM clean JOIN users USING (user_id) GROUP BY 1, 2, 3"""

BUYER_RFM_SCORES = f"""{WITH_EVENTS},
buyers AS (
    SELECT user_id, (max(max(event_at::DATE)) OVER () - max(event_at::DATE))::INT AS recency_days,
        count(*) AS frequency, round(sum(amount), 2)::DOUBLE AS monetary, count(*) OVER () AS everyone
    FROM clean WHERE event_type = 'purchase' GROUP BY user_id)
SELECT user_id, recency_days, frequency, monetary,
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // everyone)::INT AS r_score,
    (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // everyone)::INT AS f_score,
    (1 + 5 * (rank() OVER (ORDER BY monetary) - 1) // everyone)::INT AS m_score
FROM buyers"""

SESSION_FEATURES = f"""{WITH_EVENTS},
counted AS (
    SELECT *, count(*) OVER (PARTITION BY user_id, user_session, brand) AS same_brand
    FROM clean WHERE user_session <> '')
SELECT user_id, user_session, strftime(min(event_at), '%Y-%m-%d %H:%M:%S') AS start_time,
    date_diff('second', min(event_at), max(event_at)) AS duration_seconds, count(*) AS events,
    count(*) FILTER (event_type = 'purchase') AS purchases, sum(amount)::DOUBLE AS total_value,
    count(DISTINCT product_id) AS unique_products, entropy(category_top) AS entropy_cat,
    first(brand ORDER BY same_brand DESC, event_seq) AS top_brand
FROM counted GROUP BY user_id, user_session"""

CATEGORY_CONVERSION = f"""{WITH_EVENTS},
users AS (SELECT category_top, list(DISTINCT event_type) AS steps FROM clean GROUP BY category_top, user_id)
SELECT category_top, count(*) FILTER (list_contains(steps, 'view')) AS viewers,
    count(*) FILTER (list_contains(steps, 'cart')) AS cart_users,
    count(*) FILTER (list_contains(steps, 'purchase')) AS buyers,
    count(*) FILTER (list_has_all(steps, ['view', 'purchase'])) AS converted,
    coalesce(converted / nullif(viewers, 0), 0) AS conversion
FROM users GROUP BY category_top"""
