"""Task sizing for steps that buffer their input in memory. These settings do not affect results.

Spark sizes tasks by compressed bytes, but an event takes 10 to 30 times as much space in a sort or a hash table.
"""

import re
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from threading import Lock

from pyspark.sql import SparkSession

from shoptrail.sources import files

TASK_BYTES = 8 << 20

# Parquet splits only at row group boundaries. This is also the maximum input size per shuffle partition.
ROW_GROUP_BYTES = TASK_BYTES // 2
SMALL_ROW_GROUPS = {"parquet.block.size": ROW_GROUP_BYTES}

# A task sorts its rows by output partition only if it writes to more partitions than this.
OPEN_FOLDERS = 8

# Each Arrow batch is held off-heap twice: once in the JVM and once in Python.
BATCH_BYTES = 2 << 20

_PARTITIONS = "spark.sql.shuffle.partitions"
_WRITERS = "spark.sql.maxConcurrentOutputFileWriters"
_BATCH = "spark.sql.execution.arrow.maxBytesPerBatch"
_CHANGING = Lock()


def _parse_byte_size(size: str) -> int:
    number, unit = re.match(r"\s*(\d+)([kmgtp]?)", size.lower()).groups()
    return int(number) << 10 * "bkmgtp".index(unit)


def _get_task_size_overrides(
    spark: SparkSession, inputs: tuple[str, ...]
) -> dict[str, int]:
    """Return the config overrides needed to limit task size, omitting settings that are already strict enough."""
    limits = {
        "spark.sql.files.maxPartitionBytes": TASK_BYTES,
        "spark.sql.files.openCostInBytes": TASK_BYTES // 8,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": TASK_BYTES,
    }
    changes = {
        key: limit
        for key, limit in limits.items()
        if _parse_byte_size(spark.conf.get(key)) > limit
    }
    num_partitions = (
        sum(
            files.total_size(spark, path)
            for path in inputs
            if files.exists(spark, path)
        )
        // ROW_GROUP_BYTES
    )
    return changes | (
        {_PARTITIONS: num_partitions}
        if num_partitions > int(spark.conf.get(_PARTITIONS))
        else {}
    )


@contextmanager
def _override_conf(spark: SparkSession, changes: dict[str, int]) -> Iterator[None]:
    with _CHANGING:
        # If another thread has already applied the same override, that thread is responsible for restoring it.
        previous_conf = {
            key: old
            for key, new in changes.items()
            if (old := spark.conf.get(key, None)) != str(new)
        }
        for key in previous_conf:
            spark.conf.set(key, changes[key])
    try:
        yield
    finally:
        with _CHANGING:
            for key, old in previous_conf.items():
                if old is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, old)


def limit_task_size(spark: SparkSession, *inputs: str) -> AbstractContextManager[None]:
    """Temporarily limit each task's input to about ``TASK_BYTES``, regardless of the size of the ``inputs`` paths."""
    return _override_conf(spark, _get_task_size_overrides(spark, inputs))


def unsorted_writes(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily enable concurrent output writers so that tasks write partitioned tables without sorting first."""
    return _override_conf(
        spark, {} if int(spark.conf.get(_WRITERS)) else {_WRITERS: OPEN_FOLDERS}
    )


def limit_batch_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily limit Arrow batches sent to Python to about ``BATCH_BYTES``, regardless of row width."""
    return _override_conf(
        spark,
        (
            {_BATCH: BATCH_BYTES}
            if _parse_byte_size(spark.conf.get(_BATCH)) > BATCH_BYTES
            else {}
        ),
    )


def small_task_session(spark: SparkSession, *inputs: str) -> SparkSession:
    """Return a new session with the same config plus the :func:`limit_task_size` overrides, for lazy results."""
    session = spark.newSession()
    for key, value in (
        spark.conf.getAll | _get_task_size_overrides(spark, inputs)
    ).items() - session.conf.getAll.items():
        session.conf.set(key, value)
    return session
