"""DuckDB reference queries for :mod:`shoptrail.queries.events`."""

NULL_MARKERS = "('', 'NA', 'N/A', 'NULL', 'null', 'NaN', 'nan')"

MONTHLY_FILES = """['2019-Oct.csv', '2019-Nov.csv', '2019-Dec.csv', '2020-Jan.csv', '2020-Feb.csv',
    '2020-Mar.csv', '2020-Apr.csv']"""


def rows_with_reject_reason(raw_table: str) -> str:
    """Build SQL that adds the UTC timestamp and the rejection reason, if any, to each raw event."""
    return rf"""
SELECT *,
    CASE WHEN regexp_full_match(event_time,
        '\d{{4}}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d( UTC|Z|[+-]([01]\d|2[0-3]):[0-5]\d)?')
    THEN try_strptime(event_time[1:10] || ' ' || event_time[12:19], '%Y-%m-%d %H:%M:%S')
        - to_minutes(CASE event_time[20] WHEN '+' THEN 1 WHEN '-' THEN -1 ELSE 0 END
            * coalesce(try_cast(event_time[21:22] AS INT) * 60 + try_cast(event_time[24:25] AS INT), 0))
    END AS event_at,
    CASE WHEN price IS NULL OR isnan(price) THEN 'price_missing'
        WHEN price <= 0 OR isinf(price) THEN 'price_invalid'
        WHEN user_id IS NULL THEN 'user_missing'
        WHEN event_at IS NULL THEN 'time_unreadable'
    END AS reason
FROM {raw_table}"""


def clean_rows(raw_table: str) -> str:
    """Build SQL that cleans a raw event table, keeping all columns and adding the price as the decimal ``amount``."""
    return f"""
SELECT * REPLACE (if(coalesce(brand, '') IN {NULL_MARKERS}, 'unknown', brand) AS brand),
    year(event_at)::INT AS year, month(event_at)::INT AS month, hour(event_at)::INT AS hour,
    (isodow(event_at) - 1)::INT AS dow,
    strftime(event_at, '%Y-%m') AS period, date_trunc('month', event_at) AS month_start,
    split_part(if(coalesce(category_code, '') IN {NULL_MARKERS}, 'unknown', category_code), '.', 1)
        AS category_top,
    CASE WHEN price <= 50 THEN 'low' WHEN price <= 300 THEN 'mid' ELSE 'high' END AS price_bucket,
    try_cast(price AS DECIMAL(18, 6)) AS amount
FROM ({rows_with_reject_reason(raw_table)})
WHERE reason IS NULL"""


WITH_EVENTS = f"WITH clean AS MATERIALIZED ({clean_rows('shop_events')})"

CLEAN_EVENTS = f"""{WITH_EVENTS}
SELECT event_seq, file_idx, product_id, brand, price, user_id, year, month, hour, dow, category_top, price_bucket
FROM clean"""

REJECTED_EVENTS = f"""
SELECT event_seq, file_idx, reason, event_time, user_id
FROM ({rows_with_reject_reason("shop_events")})
WHERE reason IS NOT NULL"""

EVENT_QUALITY_BY_FILE = f"""{WITH_EVENTS},
numbered AS (
    SELECT event_seq, file_idx, row_number() OVER (
        PARTITION BY event_time, event_type, product_id, category_id, category_code, brand, price, user_id,
            user_session
        ORDER BY event_seq) AS copy_no
    FROM shop_events)
SELECT file_idx, count(*) AS raw_rows, count(*) FILTER (copy_no > 1) AS repeated_rows,
    count(user_id) AS clean_rows,
    count(*) FILTER (brand = 'unknown') AS unknown_brand_rows,
    count(*) FILTER (category_top = 'unknown') AS unknown_category_rows,
    count(*) FILTER (event_at < TIMESTAMP '2019-10-01' + to_months(file_idx)) AS late_rows
FROM numbered LEFT JOIN clean USING (event_seq, file_idx)
GROUP BY file_idx"""

DISCOVER_EVENT_FILES = f"""
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY folder, path ORDER BY line_id) AS line_no FROM export_lines),
listing AS (
    SELECT folder, path, list_position({MONTHLY_FILES}, path) AS place,
        count(*) FILTER (line_no > 1 AND line <> '') AS data_lines
    FROM numbered GROUP BY folder, path)
SELECT folder, path, (row_number() OVER (PARTITION BY folder ORDER BY place, path) - 1)::INT AS file_idx,
    if(place IS NULL, 'fallback', 'named') AS chosen_by, data_lines
FROM listing
WHERE place IS NOT NULL
    OR (path LIKE '%.csv' AND folder NOT IN (SELECT folder FROM listing WHERE place IS NOT NULL))"""
