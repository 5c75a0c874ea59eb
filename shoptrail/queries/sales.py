"""Sales metrics computed from the event log."""

from pyspark.sql import DataFrame, SparkSession

from shoptrail.operators import kpis, rankings, sales
from shoptrail.queries import inputs


def global_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total events, revenue, distinct users and products, and revenue per user."""
    return kpis.global_kpis(inputs.events(spark, data_dir))


def revenue_by_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue per brand."""
    return sales.revenue_by_brand(inputs.events(spark, data_dir))


def count_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events per top-level category."""
    return sales.count_by_category(inputs.events(spark, data_dir))


def top_brands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 30 brands by revenue."""
    return sales.top_brands(inputs.events(spark, data_dir))


def top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 top-level categories with the most events."""
    return sales.top_categories(inputs.events(spark, data_dir))


def hourly_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by hour of day."""
    return sales.hourly_stats(inputs.events(spark, data_dir))


def monthly_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by calendar month."""
    return sales.monthly_stats(inputs.events(spark, data_dir))


def price_bucket_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute price statistics for the low, mid and high price buckets."""
    return sales.price_bucket_stats(inputs.events(spark, data_dir))


def sales_metrics_all_groupings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales overall and by brand, category, hour, month and price bucket, in long format."""
    return sales.sales_metrics(inputs.events(spark, data_dir))


def kpis_by_event_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute KPIs per event type, separating purchase revenue from the value of view and cart events."""
    return kpis.kpis_by_event_type(inputs.events(spark, data_dir, keep=["event_type"]))


def kpis_by_brand_and_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute KPIs for every combination of the brand and price bucket filters."""
    return kpis.kpis_by_brand_and_bucket(inputs.events(spark, data_dir))


def cumulative_totals_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative totals and distinct counts after each source file."""
    return kpis.cumulative_totals_by_file(inputs.events(spark, data_dir))


def top_brands_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's top 30 brands by revenue, with their rank in the previous month."""
    return rankings.top_brands_by_month(inputs.events(spark, data_dir))


def top_products_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 products by revenue in each top-level category."""
    return rankings.top_products_by_category(inputs.events(spark, data_dir))
