"""Helpers for collecting stage metrics from Spark actions."""

from collections.abc import Callable

from py4j.protocol import Py4JJavaError
from pyspark import TaskContext
from pyspark.sql import SparkSession


def _new_stage_id(spark: SparkSession) -> int:
    return (
        spark.sparkContext.parallelize([0], 1)
        .map(lambda _: TaskContext.get().stageId())
        .collect()[0]
    )


def collect_completed_stages(spark: SparkSession, action: Callable[[], object]) -> list:
    """Run the action and return the status store's metrics for each stage it completed."""
    jvm_context = spark.sparkContext._jsc.sc()
    marker_stage_id = _new_stage_id(spark)
    action()
    jvm_context.listenerBus().waitUntilEmpty()
    status_store = jvm_context.statusStore()
    stages = []
    for stage_id in range(marker_stage_id + 1, _new_stage_id(spark)):
        try:
            stages.append(status_store.lastStageAttempt(stage_id))
        except Py4JJavaError as error:
            if (
                error.java_exception.getClass().getName()
                != "java.util.NoSuchElementException"
            ):
                raise
    # Long sessions evict skipped stages first, then the oldest. If the marker remains, so do all later completed stages.
    assert spark.sparkContext.statusTracker().getStageInfo(
        marker_stage_id
    ), "Spark has forgotten completed stages"
    return [stage for stage in stages if stage.numCompleteTasks()]
