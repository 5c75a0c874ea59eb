"""SparkSession configuration for the CLI and a helper for running independent actions concurrently."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_CONCURRENT_ACTIONS = 8


def session_builder(app_name: str = "shoptrail") -> SparkSession.Builder:
    """Return a session builder tuned for these jobs. The settings do not affect results."""
    return (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        # Each task reads only a few source files, so it can write their partitions without sorting.
        .config("spark.sql.maxConcurrentOutputFileWriters", "8")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list:
    """Run independent Spark actions concurrently and return their results in order.

    This lets small jobs share the cluster instead of queueing. They inherit the caller's job group, so
    cancelling the caller cancels them. Exceptions are raised only after all actions have finished.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
