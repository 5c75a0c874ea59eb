"""Tests for shuffle volume and skew handling when computing related products."""

from shoptrail.operators import related
from tests.support import assert_same_rows
from tests.usage import collect_completed_stages


def test_pairs_are_shuffled_once_when_catalogue_is_too_large_to_broadcast(
    spark, settings
):
    settings("spark.sql.autoBroadcastJoinThreshold", -1)
    events_df = spark.range(2_000).selectExpr(
        "id DIV 100 AS user_id", "'s' AS user_session", "id AS product_id"
    )
    stages = collect_completed_stages(
        spark, lambda: related.related_products(events_df).collect()
    )
    assert sum(stage.shuffleWriteRecords() for stage in stages) < 1.3 * 2_000 * 99


def test_salting_popular_products_does_not_change_results(spark, monkeypatch):
    product_expr = "IF(id % 6 < 2, id % 6, pmod(hash(id), 40)) AS product_id"
    events_df = spark.range(900).selectExpr(
        "id DIV 6 AS user_id", "'s' AS user_session", product_expr
    )
    unsalted_result = related.related_products(events_df).toArrow()
    monkeypatch.setattr(related, "ROWS_PER_LANE", 50)
    assert_same_rows(related.related_products(events_df), unsalted_result, tolerance=0)
