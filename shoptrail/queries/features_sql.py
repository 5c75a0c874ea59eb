"""DuckDB reference queries for :mod:`shoptrail.queries.features`."""

from collections.abc import Sequence

from shoptrail.queries.users_sql import USER_FEATURES
from shoptrail.schemas import FEATURES, NUMERIC_PROFILE_COLUMNS


def render_per_feature(
    template: str, separator: str = ", ", features: Sequence[str] = FEATURES
) -> str:
    """Render the template once per feature, substituting its name for ``{f}``, and join the results."""
    return separator.join(template.format(f=feature) for feature in features)


def unpivot_features_sql(
    table: str,
    keys: str = "user_id",
    features: Sequence[str] = FEATURES,
    prefix: str = "",
) -> str:
    """Build SQL that unpivots feature columns into rows, setting ``value`` to null where it is not finite."""
    value_expr = f"if(isfinite({prefix}{{f}}::DOUBLE), {prefix}{{f}}::DOUBLE, NULL)"
    return render_per_feature(
        f"SELECT {keys}, '{{f}}' AS feature, {value_expr} AS value FROM {table}",
        " UNION ALL ",
        features,
    )


def z_scores(table: str, fit_table: str) -> str:
    """Build SQL for per-user z-scores using the means and standard deviations of the fully imputed ``fit_table``."""
    mean = f"(SELECT avg({{f}}) FROM {fit_table})"
    stddev = (
        f"(SELECT stddev_pop({{f}}) FROM {fit_table} HAVING min({{f}}) < max({{f}}))"
    )
    return f"SELECT user_id, {render_per_feature(f'coalesce(({{f}} - {mean}) / {stddev}, 0) AS z_{{f}}')} FROM {table}"


FIVE_NUMBER_SUMMARY = """min(value) AS min_value, quantile_cont(value, 0.25) AS q1_value, median(value) AS median_value,
    quantile_cont(value, 0.75) AS q3_value, max(value) AS max_value"""

L2_NORM = f"sqrt({render_per_feature('z_{f} * z_{f}', ' + ')})"

WITH_VECTORS = f"""
WITH RECURSIVE present AS (
    SELECT user_id, {render_per_feature("if(isfinite({f}::DOUBLE), {f}::DOUBLE, NULL) AS {f}")} FROM stored_profiles),
filled AS MATERIALIZED (
    SELECT user_id, {render_per_feature("coalesce({f}, median({f}) OVER (), 0) AS {f}")},
        {render_per_feature("(present.{f} IS NULL)::INT", " + ")} AS filled_count
    FROM present),
vectors AS MATERIALIZED ({z_scores("filled", "filled")})"""

DESCRIBE_PROFILES = f"""
SELECT feature, count(value) AS value_count, count(user_id) - count(value) AS missing_count,
    avg(value) AS mean_value, stddev_samp(value) AS std_value, {FIVE_NUMBER_SUMMARY}
FROM unnest({list(NUMERIC_PROFILE_COLUMNS)}) AS features(feature)
LEFT JOIN ({unpivot_features_sql("stored_profiles", features=NUMERIC_PROFILE_COLUMNS)}) USING (feature)
GROUP BY feature"""

FEATURE_DRIFT = f"""
WITH season AS MATERIALIZED ({USER_FEATURES}),
earlier AS (
    SELECT feature, avg(value) AS old_mean, stddev_pop(value) AS old_std
    FROM ({unpivot_features_sql("stored_profiles")}) WHERE value IS NOT NULL GROUP BY feature),
later AS (
    SELECT feature, avg(value) AS new_mean, stddev_pop(value) AS new_std
    FROM ({unpivot_features_sql("season")}) GROUP BY feature)
SELECT *, (new_mean - old_mean) / nullif(old_std, 0) AS mean_shift, new_std / nullif(old_std, 0) AS std_ratio
FROM earlier FULL JOIN later USING (feature)"""

IMPUTE_MEDIAN = f"{WITH_VECTORS} SELECT * FROM filled"

STANDARDIZE_FEATURES = f"{WITH_VECTORS} SELECT * FROM vectors"

UNIT_VECTORS = f"""{WITH_VECTORS}
SELECT user_id, {L2_NORM} AS vector_length, {render_per_feature("z_{f} / if(vector_length < 1e-10, 1, vector_length) AS u_{f}")}
FROM vectors"""

SAMPLE_USERS = """
SELECT user_id, (row_number() OVER (ORDER BY md5('42:' || user_id), user_id))::INT AS sample_no
FROM stored_profiles QUALIFY sample_no <= 2048"""
