"""Physical plan checks that guard the performance of the analyses on large, skewed data."""

import re

import pytest

from shoptrail.cli import ANALYSES
from shoptrail.sources import sizing


@pytest.fixture
def plan(spark, generated, settings, capsys):
    """Return a function that captures an analysis's plan, with auto-broadcast disabled to simulate large tables."""
    settings("spark.sql.autoBroadcastJoinThreshold", -1)
    settings("spark.sql.maxMetadataStringLength", 1000)

    def explain(name: str) -> str:
        ANALYSES[name](spark, generated).explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("clean_events", 0),
        ("top_brands", 1),
        ("monthly_stats", 1),
        ("global_kpis", 2),
        ("user_features", 2),
        ("user_features_by_file", 2),
        ("session_features", 2),
        ("split_returning_users", 2),
        ("category_conversion", 2),
        ("event_quality_by_file", 2),
    ],
)
def test_plan_is_jvm_only_with_one_scan_and_partial_aggregation_before_each_shuffle(
    plan, name, shuffles
):
    nodes = plan(name).splitlines()
    shuffle_inputs = [
        child for node, child in zip(nodes, nodes[1:]) if "Exchange" in node
    ]
    assert len(shuffle_inputs) == shuffles
    assert all("partial_" in node for node in shuffle_inputs)
    assert sum("FileScan" in node for node in nodes) == 1
    assert not any(re.search("Python|Arrow|Pandas|Join", node) for node in nodes)


def test_merge_drift_does_not_rescan_events(plan):
    assert "shop_events" not in plan("profile_merge_drift")


def test_scans_use_predicate_pushdown_and_column_pruning(plan):
    top_brands_plan = plan("top_brands")
    assert (
        "ReadSchema: struct<event_time:string,brand:string,price:double,user_id:bigint>"
        in top_brands_plan
    )
    assert "GreaterThan(price,0.0)" in top_brands_plan
    assert "EqualTo(event_type,purchase)" in plan("buyer_features")


@pytest.mark.parametrize("name", ["top_brands", "top_categories", "sample_users"])
def test_top_n_limit_is_applied_per_partition(plan, name):
    physical_plan = plan(name)
    assert "TakeOrderedAndProject" in physical_plan
    assert "SinglePartition" not in physical_plan


@pytest.mark.parametrize(
    "name", ["top_products_by_category", "top_brands_by_month", "segment_top_brands"]
)
def test_top_n_per_group_is_limited_before_shuffle(plan, name):
    assert re.search("WindowGroupLimit .* Partial", plan(name))


@pytest.mark.parametrize(
    "name",
    [
        "similarity_matrix",
        "similar_users_top_k",
        "similar_user_pairs",
        "segment_similarity",
        "assign_segments",
    ],
)
def test_vector_comparisons_avoid_cross_joins(plan, name):
    assert not re.search("CartesianProduct|NestedLoop", plan(name))


def test_duplicate_detection_uses_small_partitions_without_changing_caller_session(
    spark, generated, settings
):
    settings("spark.sql.shuffle.partitions", 5)
    original_conf = spark.conf.getAll
    query_conf = ANALYSES["event_quality_by_file"](spark, generated).sparkSession.conf
    assert query_conf.get("spark.sql.files.maxPartitionBytes") == str(sizing.TASK_BYTES)
    assert (
        query_conf.get("spark.sql.shuffle.partitions") == "5"
        and spark.conf.getAll == original_conf
    )
