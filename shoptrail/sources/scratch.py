"""Intermediate results in the shared folder that ``spark.checkpoint.dir`` names.

Whatever is kept there survives the loss of any executor.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from shoptrail.sources import files

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

SaveFn = Callable[[DataFrame], DataFrame]

_COMPRESSION_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
}


def shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder. It may be unset only in local mode, which uses a temporary folder."""
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_SETTING} to a folder that all executors can reach"
            )
        folder = tempfile.mkdtemp(prefix="shoptrail-")
        fs, path = files.locate(spark, f"file:{folder}")
        fs.deleteOnExit(path)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty folder that is deleted when the application exits."""
    folder = f"{shared_folder(spark)}/{purpose}-{uuid.uuid4().hex}"
    fs, path = files.locate(spark, folder)
    fs.mkdirs(path)
    fs.deleteOnExit(path)
    return folder


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame so that downstream consumers do not recompute it."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup after each action. Intended for results that are written to storage."""
    previous_value = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        if previous_value != "true":
            spark.conf.set(SHUFFLE_CLEANUP_SETTING, previous_value)


def save_scratch_table(df: DataFrame, purpose: str) -> DataFrame:
    """Materialize a large result like :func:`materialize`, but as Parquet for compression and column pruning."""
    return _write_and_reload(
        df, f"{create_scratch_folder(df.sparkSession, purpose)}/rows"
    )


@contextmanager
def temporary_tables(spark: SparkSession, purpose: str) -> Iterator[SaveFn]:
    """Yield a function like :func:`save_scratch_table` that writes to a new folder, deleted when the block exits."""
    folder = create_scratch_folder(spark, purpose)
    try:
        yield lambda df: _write_and_reload(
            df, f"{folder}/{uuid.uuid4().hex}", **_COMPRESSION_OPTIONS
        )
    finally:
        fs, path = files.locate(spark, folder)
        fs.delete(path, True)


def _write_and_reload(df: DataFrame, location: str, **options: str) -> DataFrame:
    spark = df.sparkSession
    with releasing_shuffles(spark):
        df.write.options(**options).parquet(location)
    return spark.read.schema(df.schema).parquet(location)
