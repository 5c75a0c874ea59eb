"""DuckDB reference queries for :mod:`shoptrail.queries.sales`."""

from shoptrail.queries.events_sql import WITH_EVENTS

REVENUE = "coalesce(sum(amount), 0)::DOUBLE"
VOLUME_AGGREGATES = f"count(price) AS events, {REVENUE} AS revenue, coalesce(avg(price), 0) AS mean_price"
KPI_AGGREGATES = f"""count(price) AS events, {REVENUE} AS revenue,
    count(DISTINCT user_id) AS unique_users, count(DISTINCT product_id) AS unique_products"""

GLOBAL_KPIS = f"""{WITH_EVENTS}
SELECT count(*) AS total_events, round({REVENUE}, 2) AS total_revenue,
    count(DISTINCT user_id) AS unique_users, count(DISTINCT product_id) AS unique_products,
    coalesce(total_revenue / nullif(unique_users, 0), 0) AS avg_ticket
FROM clean"""

REVENUE_BY_BRAND = (
    f"{WITH_EVENTS} SELECT brand, {REVENUE} AS revenue FROM clean GROUP BY brand"
)

COUNT_BY_CATEGORY = f"{WITH_EVENTS} SELECT category_top, count(*) AS events FROM clean GROUP BY category_top"

TOP_BRANDS = f"""{WITH_EVENTS}
SELECT brand, (row_number() OVER (ORDER BY round(sum(amount), 4) DESC, brand))::INT AS brand_rank,
    {REVENUE} AS revenue
FROM clean GROUP BY brand QUALIFY brand_rank <= 30"""

TOP_CATEGORIES = f"""{WITH_EVENTS}
SELECT category_top, (row_number() OVER (ORDER BY count(*) DESC, category_top))::INT AS category_rank,
    count(*) AS events
FROM clean GROUP BY category_top QUALIFY category_rank <= 20"""

HOURLY_STATS = f"""{WITH_EVENTS}
SELECT hour::INT AS hour, {VOLUME_AGGREGATES}
FROM range(24) AS hours(hour) LEFT JOIN clean USING (hour)
GROUP BY hour"""

MONTHLY_STATS = f"""{WITH_EVENTS}
SELECT year, month, period, {VOLUME_AGGREGATES} FROM clean GROUP BY year, month, period"""

PRICE_BUCKET_STATS = f"""{WITH_EVENTS}
SELECT price_bucket, count(price) AS events,
    coalesce(round_even(sum(amount) * 10000 / count(price), 0) / 10000, 0) AS mean_price,
    coalesce(round(stddev_pop(price), 4), 0) AS std_price,
    coalesce(round(min(price), 4), 0) AS min_price, coalesce(round(max(price), 4), 0) AS max_price
FROM unnest(['low', 'mid', 'high']) AS buckets(price_bucket) LEFT JOIN clean USING (price_bucket)
GROUP BY price_bucket"""

SALES_METRICS_ALL_GROUPINGS = f"""{WITH_EVENTS},
entries AS (
    SELECT 'total' AS dimension, 'all' AS entry, price, amount FROM clean
    UNION ALL SELECT 'brand', brand, price, amount FROM clean
    UNION ALL SELECT 'category', category_top, price, amount FROM clean
    UNION ALL SELECT 'hour', hour::VARCHAR, price, amount FROM clean
    UNION ALL SELECT 'month', period, price, amount FROM clean
    UNION ALL SELECT 'bucket', price_bucket, price, amount FROM clean
    UNION ALL SELECT 'total', 'all', NULL, NULL
    UNION ALL SELECT 'hour', unnest(range(24))::VARCHAR, NULL, NULL
    UNION ALL SELECT 'bucket', unnest(['low', 'mid', 'high']), NULL, NULL)
SELECT dimension, entry, {VOLUME_AGGREGATES}, coalesce(stddev_pop(price), 0) AS std_price,
    coalesce(min(price), 0) AS min_price, coalesce(max(price), 0) AS max_price
FROM entries GROUP BY dimension, entry"""

KPIS_BY_EVENT_TYPE = f"""{WITH_EVENTS},
types AS (SELECT coalesce(event_type, 'unknown') AS event_type, {KPI_AGGREGATES} FROM clean GROUP BY 1)
SELECT event_type, events, revenue, revenue / sum(revenue) OVER () AS revenue_share,
    unique_users, unique_products, revenue / unique_users AS avg_ticket
FROM types"""

KPIS_BY_BRAND_AND_BUCKET = f"""{WITH_EVENTS},
brands AS (SELECT brand_rank, brand FROM ({TOP_BRANDS}) WHERE brand_rank <= 20 UNION ALL SELECT 0, NULL),
choices AS (SELECT brand_rank, unnest(['low', 'mid', 'high', 'all']) AS price_bucket, brand FROM brands)
SELECT choices.*, {KPI_AGGREGATES}, coalesce(revenue / nullif(unique_users, 0), 0) AS avg_ticket
FROM choices LEFT JOIN clean
    ON (brand_rank = 0 OR choices.brand = clean.brand) AND choices.price_bucket IN ('all', clean.price_bucket)
GROUP BY 1, 2, 3"""

CUMULATIVE_TOTALS_BY_FILE = f"""{WITH_EVENTS},
totals AS (
    SELECT upto AS file_idx, {KPI_AGGREGATES}
    FROM (SELECT DISTINCT file_idx AS upto FROM clean) JOIN clean ON file_idx <= upto
    GROUP BY upto)
SELECT file_idx, events AS total_events, revenue AS total_revenue, unique_users, unique_products,
    unique_users - lag(unique_users, 1, 0) OVER (ORDER BY file_idx) AS new_users,
    unique_products - lag(unique_products, 1, 0) OVER (ORDER BY file_idx) AS new_products
FROM totals"""

TOP_BRANDS_BY_MONTH = f"""{WITH_EVENTS},
ranked AS (
    SELECT period, month_start, brand, {REVENUE} AS revenue,
        (row_number() OVER (PARTITION BY period ORDER BY round(sum(amount), 4) DESC, brand))::INT AS brand_rank,
        sum(amount) / sum(sum(amount)) OVER (PARTITION BY period) AS revenue_share
    FROM clean GROUP BY period, month_start, brand)
SELECT this.period, this.brand, this.brand_rank, this.revenue, this.revenue_share,
    earlier.brand_rank AS previous_rank
FROM ranked AS this LEFT JOIN ranked AS earlier
    ON earlier.brand = this.brand AND earlier.month_start + INTERVAL 1 MONTH = this.month_start
WHERE this.brand_rank <= 30"""

TOP_PRODUCTS_BY_CATEGORY = f"""{WITH_EVENTS}
SELECT category_top, product_id,
    (row_number() OVER (PARTITION BY category_top ORDER BY round(sum(amount), 4) DESC, product_id))::INT
        AS product_rank,
    count(*) AS events, {REVENUE} AS revenue, count(DISTINCT user_id) AS unique_users
FROM clean WHERE product_id IS NOT NULL
GROUP BY category_top, product_id QUALIFY product_rank <= 10"""
