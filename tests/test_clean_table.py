"""Test memory usage when writing the clean events table."""

from shoptrail.plans import ingest
from shoptrail.queries import inputs
from tests.usage import collect_completed_stages


def test_clean_events_are_written_without_shuffle_or_sort(
    spark, workspace, odd, settings
):
    settings("spark.sql.maxConcurrentOutputFileWriters", 0)
    stages = collect_completed_stages(
        spark,
        lambda: ingest.save_clean_events(
            inputs.table(spark, odd, "shop_events"), workspace
        ),
    )
    assert [stage.peakExecutionMemory() for stage in stages] == [0]
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"
