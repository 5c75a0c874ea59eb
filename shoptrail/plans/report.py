"""Build, save and query the sales report, a small JSON document of totals, rankings and time series."""

from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from shoptrail.errors import MissingInputError
from shoptrail.functions import named
from shoptrail.functions.labels import PRICE_BUCKETS
from shoptrail.functions.times import month_number
from shoptrail.operators import kpis, sales
from shoptrail.schemas import ColumnTypes, to_ddl
from shoptrail.session import run_concurrently
from shoptrail.sources import files
from shoptrail.sources.scratch import materialize

TOTALS_SCHEMA = {
    "total_events": "bigint",
    "total_revenue": "double",
    "unique_users": "bigint",
    "unique_products": "bigint",
}


class ReportSection(NamedTuple):
    """Definition of a report section: its dimension, key field and record schema."""

    dimension: str
    key: str
    fields: ColumnTypes


_VOLUME_FIELDS = {"events": "bigint", "revenue": "double", "mean_price": "double"}
_PRICE_FIELDS = dict.fromkeys(sales.PRICE_STATISTICS, "double")

REPORT_SECTIONS = {
    "revenue_by_brand": ReportSection(
        "brand", "brand", {"brand": "string", "brand_rank": "int", "revenue": "double"}
    ),
    "count_by_category": ReportSection(
        "category",
        "category_top",
        {"category_top": "string", "category_rank": "int", "events": "bigint"},
    ),
    "hourly_stats": ReportSection("hour", "hour", {"hour": "int", **_VOLUME_FIELDS}),
    "monthly_stats": ReportSection(
        "month",
        "period",
        {"year": "int", "month": "int", "period": "string", **_VOLUME_FIELDS},
    ),
    "price_bucket_stats": ReportSection(
        "bucket",
        "price_bucket",
        {"price_bucket": "string", "events": "bigint", **_PRICE_FIELDS},
    ),
}


def _build_section_records(metrics: DataFrame, listed: ReportSection) -> list[dict]:
    """Collect the records of one report section in display order."""
    df = metrics.where(f"dimension = '{listed.dimension}'").withColumnRenamed(
        "entry", listed.key
    )
    match listed.dimension:
        case "brand":
            df, sort_key = sales.rank_brands(df), "brand_rank"
        case "category":
            df = sales.rank_categories(df)
            sort_key = "category_rank"
        case "hour":
            df = df.selectExpr("int(hour) AS hour", *_VOLUME_FIELDS)
            sort_key = "hour"
        case "month":
            date_parts = named(
                year="int(left(period, length(period) - 3))",
                month="int(right(period, 2))",
            )
            df = df.select("*", *date_parts)
            sort_key = month_number()
        case _:
            df = sales.round_bucket_stats(df)
            sort_key = f"array_position(array{PRICE_BUCKETS}, price_bucket)"
    sorted_rows = sorted(
        df.selectExpr(f"{sort_key} AS place", *listed.fields).collect()
    )
    return [dict(zip(listed.fields, values)) for _, *values in sorted_rows]


def _lists(events: DataFrame) -> dict[str, list[dict]]:
    metrics = materialize(sales.sales_metrics(events))
    section_records = run_concurrently(
        events.sparkSession,
        *(
            partial(_build_section_records, metrics, section)
            for section in REPORT_SECTIONS.values()
        ),
    )
    return dict(zip(REPORT_SECTIONS, section_records))


def build_sales_report(events: DataFrame) -> dict:
    """Build the sales report from clean events. It grows by only one record per month, regardless of event volume."""
    totals, sections = run_concurrently(
        events.sparkSession,
        lambda: kpis.global_kpis(events).selectExpr(*TOTALS_SCHEMA).first(),
        lambda: _lists(events),
    )
    return totals.asDict() | sections


def load_report(spark: SparkSession, location: str) -> dict:
    """Load the saved report, or return an empty dict if it does not exist."""
    return files.read_json(spark, location) if files.exists(spark, location) else {}


def update_report(spark: SparkSession, location: str, entries: dict) -> None:
    """Merge entries into the saved report, overwriting matching keys and preserving the rest."""
    files.write_json(spark, location, load_report(spark, location) | entries)


class SavedReport:
    """Exposes the sales metrics of a saved report as DataFrames."""

    def __init__(self, spark: SparkSession, location: str):
        if not load_report(spark, location).keys() >= {
            *TOTALS_SCHEMA,
            *REPORT_SECTIONS,
        }:
            raise MissingInputError(
                f"There is no sales report at {location}; run the ingest phase first"
            )
        schema = TOTALS_SCHEMA | {
            name: f"array<struct<{to_ddl(section.fields)}>>"
            for name, section in REPORT_SECTIONS.items()
        }
        self._row = spark.read.schema(to_ddl(schema)).json(
            location, multiLine=True, mode="FAILFAST"
        )

    def totals(self) -> DataFrame:
        """Return a single row with the four ``TOTALS_SCHEMA`` columns."""
        return self._row.selectExpr(*TOTALS_SCHEMA)

    def table(self, name: str) -> DataFrame:
        """Return the records of the named section in ``REPORT_SECTIONS``."""
        return self._row.selectExpr(f"inline({name})")

    def entries(self) -> DataFrame:
        """Flatten the report to one row per section and entry. Measures that a section lacks are null."""
        totals_df = self._row.select(
            *named(
                section="'total'",
                entry="'all'",
                entry_no="1",
                events="total_events",
                revenue="total_revenue",
            ),
            "unique_users",
            "unique_products",
        )
        section_dfs = (
            self._row.selectExpr(f"posexplode({name})").select(
                *named(
                    section=f"'{dimension}'",
                    entry=f"string(col.{key})",
                    entry_no="pos + 1",
                ),
                "col.*",
            )
            for name, (dimension, key, _) in REPORT_SECTIONS.items()
        )
        flattened_df = reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True),
            section_dfs,
            totals_df,
        )
        return flattened_df.selectExpr(
            "section",
            "entry",
            "entry_no",
            *sales.MEASURES,
            "unique_users",
            "unique_products",
        )
