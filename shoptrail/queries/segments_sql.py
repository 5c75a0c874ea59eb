"""DuckDB reference queries for :mod:`shoptrail.queries.segments`."""

from shoptrail.queries.events_sql import WITH_EVENTS
from shoptrail.queries.features_sql import (
    FIVE_NUMBER_SUMMARY,
    WITH_VECTORS,
    render_per_feature,
    unpivot_features_sql,
    z_scores,
)
from shoptrail.queries.similarity_sql import cosine_similarity_sql
from shoptrail.queries.users_sql import USER_FEATURES
from shoptrail.schemas import FEATURES, PROFILE_SCHEMA

_DOUBLE_COLUMNS = [name for name, dtype in PROFILE_SCHEMA.items() if dtype == "double"]

FINITE_PROFILES = f"""
SELECT * REPLACE ({render_per_feature("if(isfinite({f}), {f}, NULL) AS {f}", features=_DOUBLE_COLUMNS)}) FROM stored_profiles"""

VALID_LABELS = "(SELECT DISTINCT user_id, segment FROM segment_labels WHERE segment BETWEEN 0 AND 4)"

WITH_MEMBERS = f"""{WITH_VECTORS},
segments AS (SELECT range::INT AS segment FROM range(5)),
members AS (SELECT * FROM ({FINITE_PROFILES}) JOIN {VALID_LABELS} USING (user_id)),
member_vectors AS (SELECT * FROM vectors JOIN {VALID_LABELS} USING (user_id))"""


def _nearest_centre_sql(vector_table: str) -> str:
    return f"""
SELECT user_id, centre_id, sqrt({render_per_feature("pow(z_{f} - centre.{f}, 2)", " + ")}) AS distance
FROM {vector_table}, start_centres AS centre
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY distance, centre_id) = 1"""


def _histogram_sql(window_spec: str) -> str:
    return f"""{WITH_MEMBERS},
ranged AS (
    SELECT segment, round(total_spend * 1e6)::HUGEINT AS micros,
        min(micros) OVER ({window_spec}) AS low, max(micros) OVER ({window_spec}) - low AS width
    FROM members WHERE total_spend IS NOT NULL),
binned AS (SELECT *, least((micros - low) * 40 // greatest(width, 1) + 1, 40)::INT AS bin_no FROM ranged)
SELECT segment, bin_no, (low + width * (bin_no - 1) / 40) / 1e6 AS bin_low,
    (low + width * bin_no / 40) / 1e6 AS bin_high, count(*) AS users
FROM binned GROUP BY segment, bin_no, low, width"""


def _round_three_decimals(expr: str) -> str:
    return f"round_even(round({expr} * 1000, 7), 0) / 1000"


ASSIGN_SEGMENTS = f"{WITH_VECTORS} {_nearest_centre_sql('vectors')}"

USERS_WITH_SEGMENTS = f"""{WITH_MEMBERS}
SELECT user_id, segment, 'Seg ' || segment AS segment_name, * EXCLUDE (user_id, segment) FROM members"""

SEGMENT_SIZES = f"""{WITH_MEMBERS}
SELECT segment, count(user_id) AS users, coalesce(users / nullif(sum(users) OVER (), 0), 0) AS share
FROM segments LEFT JOIN members USING (segment) GROUP BY segment"""

SEGMENT_STATS = f"""{WITH_MEMBERS}
SELECT segment, feature, count(value) AS users, coalesce(avg(value), 0) AS mean_value,
    coalesce(stddev_pop(value), 0) AS std_value,
    coalesce(min(value), 0) AS min_value, coalesce(max(value), 0) AS max_value
FROM (SELECT segment, unnest({list(FEATURES)}) AS feature FROM segments)
LEFT JOIN ({unpivot_features_sql("member_vectors", "segment", prefix="z_")}) USING (segment, feature)
GROUP BY segment, feature"""

SEGMENT_RADAR = f"""{WITH_MEMBERS}
SELECT segment, 'Seg ' || segment AS segment_name, {render_per_feature("coalesce(avg(z_{f}), 0) AS z_{f}")}
FROM segments LEFT JOIN member_vectors USING (segment) GROUP BY segment"""

SEGMENT_SUMMARY = f"""{WITH_MEMBERS}
SELECT segment, feature, count(value) AS value_count, {_round_three_decimals("favg(value)")} AS mean_value,
    {_round_three_decimals("stddev_samp(value)")} AS std_value,
    {_round_three_decimals("min(value)")} AS min_value, {_round_three_decimals("max(value)")} AS max_value
FROM ({unpivot_features_sql("members", "segment")}) GROUP BY segment, feature"""

SEGMENT_BOX_STATS = f"""{WITH_MEMBERS}
SELECT segment, feature, count(*) AS value_count, {FIVE_NUMBER_SUMMARY}
FROM ({unpivot_features_sql("members", "segment")}) WHERE value IS NOT NULL GROUP BY segment, feature"""

SEGMENT_HISTOGRAM = _histogram_sql("")

SEGMENT_DRILLDOWN = f"""
SELECT *, users / sum(users) OVER (PARTITION BY segment) AS share FROM ({_histogram_sql("PARTITION BY segment")})"""

SEGMENT_TOP_BRANDS = f"""{WITH_EVENTS},
sums AS (
    SELECT segment, brand, sum(amount) AS total FROM clean JOIN {VALID_LABELS} USING (user_id) GROUP BY 1, 2)
SELECT segment, brand,
    (row_number() OVER (PARTITION BY segment ORDER BY round(total, 4) DESC, brand))::INT AS brand_rank,
    total::DOUBLE AS revenue, total / sum(total) OVER (PARTITION BY segment) AS revenue_share,
    revenue_share / (sum(total) OVER (PARTITION BY brand) / sum(total) OVER ()) AS lift
FROM sums QUALIFY brand_rank <= 30"""

SEGMENT_MONTHLY_SALES = f"""{WITH_EVENTS}
SELECT coalesce(segment, -1) AS segment, period, count(*) AS events, sum(amount)::DOUBLE AS revenue
FROM clean LEFT JOIN {VALID_LABELS} USING (user_id) GROUP BY 1, 2"""

SEGMENT_MIGRATION = f"""{WITH_VECTORS},
new_vectors AS ({z_scores(f"({USER_FEATURES})", "filled")}),
earlier AS ({_nearest_centre_sql("vectors")}),
later AS ({_nearest_centre_sql("new_vectors")})
SELECT earlier.centre_id AS old_centre, later.centre_id AS new_centre,
    CASE WHEN old_centre IS NULL THEN 'new' WHEN new_centre IS NULL THEN 'lapsed'
        WHEN old_centre = new_centre THEN 'stayed' ELSE 'moved' END AS movement,
    count(*) AS users
FROM earlier FULL JOIN later USING (user_id)
GROUP BY 1, 2"""

SEGMENT_SIMILARITY = f"""{WITH_MEMBERS},
pairs AS (
    SELECT a.segment AS segment_a, b.segment AS segment_b, similarity
    FROM ({cosine_similarity_sql("member_vectors")})
    JOIN members AS a ON a.user_id = user_a JOIN members AS b ON b.user_id = user_b
    WHERE user_a <> user_b)
SELECT segment_a, segment_b, count(similarity) AS pairs, coalesce(avg(similarity), 0) AS mean_similarity
FROM (SELECT a.segment AS segment_a, b.segment AS segment_b FROM segments AS a, segments AS b)
LEFT JOIN pairs USING (segment_a, segment_b) GROUP BY 1, 2"""

SEGMENT_SILHOUETTE = f"""{WITH_MEMBERS},
distances AS (
    SELECT a.user_id, a.segment, b.segment AS other, avg({render_per_feature("pow(a.z_{f} - b.z_{f}, 2)", " + ")}) AS mean
    FROM member_vectors AS a LEFT JOIN member_vectors AS b ON a.user_id <> b.user_id GROUP BY 1, 2, 3),
scores AS (
    SELECT segment, min(mean) FILTER (other = segment) AS inside, min(mean) FILTER (other <> segment) AS outside,
        coalesce((outside - inside) / nullif(greatest(inside, outside), 0), 0) AS silhouette
    FROM distances GROUP BY user_id, segment)
SELECT segment, count(*) AS users, avg(silhouette) AS mean_silhouette, count(*) FILTER (silhouette < 0) AS misfits
FROM scores GROUP BY segment"""
