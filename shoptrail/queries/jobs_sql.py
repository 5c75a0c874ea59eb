"""DuckDB reference queries for the jobs in :mod:`shoptrail.queries.jobs` that do not use a fitted model."""

from shoptrail.queries.events_sql import clean_rows
from shoptrail.queries.sales_sql import KPI_AGGREGATES
from shoptrail.queries.segments_sql import FINITE_PROFILES
from shoptrail.queries.users_sql import (
    MERGED_FILE_PROFILES,
    USER_FEATURES,
    merge_features_sql,
)

PROFILE_JOB = MERGED_FILE_PROFILES

REINGEST_RESENT_FILES = f"""
WITH latest AS (
    SELECT *, true AS replaced FROM resent_events
    UNION ALL SELECT *, false FROM shop_events WHERE file_idx NOT IN (SELECT file_idx FROM resent_events))
SELECT file_idx, replaced, {KPI_AGGREGATES}
FROM (SELECT DISTINCT file_idx, replaced FROM latest)
LEFT JOIN ({clean_rows("latest")}) USING (file_idx, replaced)
GROUP BY file_idx, replaced"""

REFRESH_PROFILES_AFTER_RESEND = f"""
WITH latest AS (
    FROM resent_events UNION ALL FROM shop_events WHERE file_idx NOT IN (SELECT file_idx FROM resent_events)),
either AS (FROM resent_events UNION ALL FROM shop_events WHERE file_idx IN (SELECT file_idx FROM resent_events))
SELECT user_id,
    CASE WHEN earlier.user_id IS NULL THEN 'insert' WHEN later.user_id IS NULL THEN 'delete'
        WHEN user_id IN (SELECT user_id FROM ({clean_rows("either")})) THEN 'update' ELSE 'keep' END AS action,
    later.* EXCLUDE (user_id)
FROM (SELECT DISTINCT user_id FROM ({clean_rows("shop_events")})) AS earlier
FULL JOIN ({MERGED_FILE_PROFILES.replace("shop_events", "latest")}) AS later USING (user_id)"""

UPSERT_PROFILE_STORE = f"""
WITH sides AS (SELECT *, 0 AS side FROM ({FINITE_PROFILES}) UNION ALL SELECT *, 1 FROM ({USER_FEATURES}))
SELECT user_id, CASE WHEN count(*) = 2 THEN 'update' WHEN min(side) = 0 THEN 'keep' ELSE 'insert' END AS action,
    {merge_features_sql("side")}
FROM sides GROUP BY user_id"""
