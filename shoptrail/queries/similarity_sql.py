"""Brute-force DuckDB reference queries for :mod:`shoptrail.queries.similarity`."""

from shoptrail.queries.events_sql import clean_rows
from shoptrail.queries.features_sql import (
    L2_NORM,
    SAMPLE_USERS,
    WITH_VECTORS,
    render_per_feature,
    z_scores,
)


def cosine_similarity_sql(vector_table: str) -> str:
    """Build SQL for the cosine similarity of every ordered pair of users in a table of z-scores."""
    vectors_with_norm = f"(SELECT *, {L2_NORM} AS norm FROM {vector_table})"
    return f"""
SELECT a.user_id AS user_a, b.user_id AS user_b,
    if(least(a.norm, b.norm) < 1e-10, 0,
        greatest(-1, least(1, ({render_per_feature("a.z_{f} * b.z_{f}", " + ")}) / (a.norm * b.norm)))) AS similarity
FROM {vectors_with_norm} AS a, {vectors_with_norm} AS b"""


SIMILARITY_MATRIX = f"""{WITH_VECTORS},
sampled AS MATERIALIZED (SELECT * FROM filled SEMI JOIN ({SAMPLE_USERS}) USING (user_id)),
sample_vectors AS MATERIALIZED ({z_scores("sampled", "sampled")})
{cosine_similarity_sql("sample_vectors")}"""

SIMILARITY_BLOCK = f"""
WITH shown AS (SELECT * FROM ({SAMPLE_USERS}) WHERE sample_no <= 100)
SELECT a.sample_no AS row_no, b.sample_no AS col_no, user_a, user_b, similarity
FROM ({SIMILARITY_MATRIX}) JOIN shown AS a ON a.user_id = user_a JOIN shown AS b ON b.user_id = user_b"""

SIMILAR_USERS_TOP_K = f"""{WITH_VECTORS}
SELECT user_a AS user_id,
    (row_number() OVER (PARTITION BY user_a ORDER BY round(similarity, 9) DESC, user_b))::INT AS neighbour_rank,
    user_b AS neighbour_id, similarity
FROM ({cosine_similarity_sql("vectors")}) WHERE user_a <> user_b QUALIFY neighbour_rank <= 10"""

SIMILAR_USER_PAIRS = f"""{WITH_VECTORS}
SELECT * FROM ({cosine_similarity_sql("vectors")}) WHERE user_a < user_b AND similarity >= 0.999"""

LOOKALIKE_GROUPS = f"""{WITH_VECTORS},
links AS MATERIALIZED (SELECT user_a, user_b FROM ({cosine_similarity_sql("vectors")}) WHERE similarity >= 0.999),
reachable(origin, user_id) AS (
    SELECT user_id, user_id FROM vectors WHERE user_id NOT IN (SELECT user_b FROM links WHERE user_a < user_b)
    UNION SELECT origin, user_b FROM reachable JOIN links ON user_a = user_id)
SELECT user_id, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reachable GROUP BY user_id"""


def _distinct_purchases_sql(time_filter: str) -> str:
    return f"""
SELECT DISTINCT user_id, product_id FROM ({clean_rows("shop_events")})
WHERE event_type = 'purchase' AND product_id IS NOT NULL AND {time_filter}"""


def _recommendations_sql(time_filter: str) -> str:
    return f"""
WITH bought AS ({_distinct_purchases_sql(time_filter)}),
scored AS (
    SELECT near.user_id, product_id, sum(similarity) AS score, count(*)::INT AS supporters
    FROM ({SIMILAR_USERS_TOP_K}) AS near JOIN bought ON bought.user_id = neighbour_id
    WHERE similarity > 0 GROUP BY 1, 2)
SELECT user_id,
    (row_number() OVER (PARTITION BY user_id ORDER BY round(score, 6) DESC, product_id))::INT AS product_rank,
    product_id, score, supporters
FROM scored ANTI JOIN bought USING (user_id, product_id) QUALIFY product_rank <= 5"""


NEIGHBOUR_RECOMMENDATIONS = _recommendations_sql("true")

RECOMMENDATION_BACKTEST = f"""
WITH history AS ({_distinct_purchases_sql("event_at < '2020-03-01'")}),
targets AS (FROM ({_distinct_purchases_sql("event_at >= '2020-03-01'")} EXCEPT FROM history) SEMI JOIN stored_profiles USING (user_id)),
judged AS (SELECT DISTINCT user_id FROM targets),
offers AS (FROM judged, (SELECT product_id, count(*) AS buyers FROM history GROUP BY 1)),
lists AS (
    SELECT 'neighbours' AS listed_by, user_id, product_id, product_rank
    FROM ({_recommendations_sql("event_at < '2020-03-01'")}) SEMI JOIN judged USING (user_id)
    UNION ALL
    SELECT 'popular', user_id, product_id, row_number() OVER (PARTITION BY user_id ORDER BY -buyers, product_id)
    FROM offers ANTI JOIN history USING (user_id, product_id)),
marked AS (SELECT lists.*, targets.user_id AS hit FROM lists LEFT JOIN targets USING (user_id, product_id))
SELECT method, k::INT AS k, (SELECT count(*) FROM judged) AS users, count(product_id) AS recommended,
    count(hit) AS hits, count(DISTINCT hit) AS hit_users,
    count(DISTINCT hit) / (SELECT greatest(count(*), 1) FROM judged) AS hit_rate
FROM (FROM unnest(['neighbours', 'popular']) AS methods(method), range(1, 6) AS lengths(k))
LEFT JOIN marked ON listed_by = method AND product_rank <= k GROUP BY method, k"""

RELATED_PRODUCTS = f"""
WITH seen AS (
    SELECT user_id, user_session, product_id, count(*) OVER (PARTITION BY product_id) AS visits
    FROM ({clean_rows("shop_events")}) WHERE user_session <> '' AND product_id IS NOT NULL GROUP BY 1, 2, 3),
pairs AS (
    SELECT a.product_id, b.product_id AS related_id, count(*) AS shared_visits,
        count(*) / sqrt(min(a.visits * b.visits)) AS similarity
    FROM seen AS a JOIN seen AS b USING (user_id, user_session) WHERE a.product_id <> b.product_id GROUP BY 1, 2)
SELECT product_id,
    (row_number() OVER (PARTITION BY product_id ORDER BY round(similarity, 9) DESC, related_id))::INT AS related_rank,
    related_id, shared_visits, similarity
FROM pairs QUALIFY related_rank <= 10"""
