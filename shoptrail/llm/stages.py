"""Checkpoint corpus pipeline stages to durable storage so that an interrupted run can resume.

Each stage attempt writes a new table under ``<output>/<stage>/``. The manifest ``<output>/<stage>.json`` is written
last and points to the completed attempt. Nothing is ever overwritten or deleted.
"""

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from shoptrail.errors import InputError, MissingInputError
from shoptrail.llm import queries
from shoptrail.sources import files
from shoptrail.sources.scratch import releasing_shuffles

Stage = tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]


def save_stages(
    spark: SparkSession, stages: Sequence[Stage], data_dir: str, output: str
) -> dict[str, dict]:
    """Run the stages in order on the documents in ``data_dir``, skipping those already checkpointed in ``output``.

    Returns each stage's manifest: its ``table`` path relative to ``output``, ``rows_in``, ``rows_out`` and its
    ``made_from`` lineage. Raises ``InputError`` if a checkpoint was built from a different upstream stage, or from
    input tables with different locations or sizes.
    """
    lineage = _input_sizes(spark, data_dir)
    docs = queries.table(spark, data_dir, "documents")
    manifests = {}
    for name, stage in stages:
        manifest_path = f"{output}/{name}.json"
        if not files.exists(spark, manifest_path):
            table = f"{name}/{uuid.uuid4().hex}"
            result = stage(spark, docs, data_dir)
            with releasing_shuffles(spark):
                result.write.parquet(f"{output}/{table}")
            counts = {
                "rows_in": docs.count(),
                "rows_out": _read_table(spark, output, table).count(),
            }
            files.write_json(
                spark,
                manifest_path,
                {"table": table, **counts, "made_from": lineage},
                replace=False,
            )
        manifests[name] = files.read_json(spark, manifest_path)
        if manifests[name]["made_from"] != lineage:
            raise InputError(
                f"The stage {name} in {output} was made from other input; choose a new output folder"
            )
        lineage = manifests[name]["table"]
        docs = _read_table(spark, output, lineage)
    return manifests


def read_stage(spark: SparkSession, output: str, name: str) -> DataFrame:
    """Read the output of a completed stage. Partial output from an interrupted stage is treated as missing."""
    return _read_table(
        spark, output, files.read_json(spark, f"{output}/{name}.json")["table"]
    )


def _read_table(spark: SparkSession, output: str, table: str) -> DataFrame:
    return spark.read.parquet(files.escape_glob(f"{output}/{table}"))


def _input_sizes(spark: SparkSession, data_dir: str) -> dict[str, int]:
    """Return input table sizes in bytes by location. Fails fast on missing tables, before any expensive stage runs."""
    locations = [f"{data_dir.rstrip('/')}/{name}.parquet" for name in queries.TABLES]
    if missing := [
        location for location in locations if not files.exists(spark, location)
    ]:
        raise MissingInputError(f"These tables do not exist: {', '.join(missing)}")
    return {location: files.total_size(spark, location) for location in locations}
