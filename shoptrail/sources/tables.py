"""Read and write Parquet tables with completeness checks, and create small DataFrames from Python values."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shoptrail.errors import MissingInputError, SchemaError
from shoptrail.schemas import ColumnTypes, to_ddl
from shoptrail.sources import files

SUCCESS_MARKER_OPTION = "mapreduce.fileoutputcommitter.marksuccessfuljobs"
BROADCAST_BYTES = 16 << 20


def _reject_foreign_files(spark: SparkSession, location: str) -> None:
    if files.exists(spark, location) and not files.exists(
        spark, f"{location}/_SUCCESS"
    ):
        for file in files.walk(spark, location):
            if not file.path.rpartition("/")[2].startswith(("part-", ".", "_")):
                raise FileExistsError(
                    f"{location} is not a table and will not be replaced: it holds {file.path}"
                )


def write_table(
    rows: DataFrame, location: str, partition_by: Sequence[str] = (), **options: object
) -> None:
    """Write a full table as Snappy Parquet, regardless of the session's writer settings.

    Overwrites an existing table, complete or partial, but refuses to overwrite any other data.
    """
    _reject_foreign_files(rows.sparkSession, location)
    options |= {
        "compression": "snappy",
        "partitionOverwriteMode": "static",
        SUCCESS_MARKER_OPTION: "true",
    }
    rows.write.mode("overwrite").options(**options).partitionBy(*partition_by).parquet(
        location
    )


def _get_pending_swap_partitions(spark: SparkSession, location: str) -> set[int]:
    """Return the partitions of an existing table whose overwrite has started but not finished."""
    if not files.exists(spark, f"{location}/_SUCCESS"):
        raise MissingInputError(
            f"There is no complete table at {location}; run the job that writes it first"
        )
    marker_path = f"{location}/_swap.json"
    return (
        set(files.read_json(spark, marker_path)["pending"])
        if files.exists(spark, marker_path)
        else set()
    )


def require_table(spark: SparkSession, location: str) -> None:
    """Raise unless the table's last write completed. Partial output from an interrupted job is treated as missing."""
    if pending := _get_pending_swap_partitions(spark, location):
        raise MissingInputError(
            f"The replacement of the folders {sorted(pending)} of {location} stopped; repeat it"
        )


def read_table(
    spark: SparkSession, location: str, columns: ColumnTypes | None = None
) -> DataFrame:
    """Read a table written by :func:`write_table`, inferring the schema unless ``columns`` is given."""
    require_table(spark, location)
    if columns is None:
        return spark.read.parquet(location)
    return spark.read.schema(to_ddl(columns)).parquet(location).selectExpr(*columns)


def save_table(
    rows: DataFrame, location: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a table with :func:`write_table` and read it back."""
    write_table(rows, location, partition_by)
    return read_table(rows.sparkSession, location, dict(rows.dtypes))


def replace_partitions(
    rows: DataFrame, location: str, column: str, partition_values: Iterable[int]
) -> None:
    """Overwrite the partitions where ``column`` is in ``partition_values`` with ``rows``.

    The table is unreadable until the overwrite completes. If the call is interrupted, retry it to finish.
    """
    spark = rows.sparkSession
    partition_values = set(partition_values)
    pending = _get_pending_swap_partitions(spark, location) | partition_values
    non_empty_partitions = {
        value for (value,) in rows.select(column).distinct().collect()
    }
    files.write_json(spark, f"{location}/_swap.json", {"pending": sorted(pending)})
    writer = rows.write.mode("overwrite").options(
        compression="snappy", partitionOverwriteMode="dynamic"
    )
    writer.partitionBy(column).parquet(location)
    # Dynamic partition overwrite skips partitions with no new rows, so overwrite those with an empty table.
    for value in partition_values - non_empty_partitions:
        write_table(rows.where("false").drop(column), f"{location}/{column}={value}")
    files.write_json(
        spark, f"{location}/_swap.json", {"pending": sorted(pending - partition_values)}
    )


def require_columns(
    rows: DataFrame, required_columns: Iterable[str], table: str
) -> None:
    """Fail fast with a ``SchemaError`` that lists all missing columns."""
    missing_columns = [name for name in required_columns if name not in rows.columns]
    if missing_columns:
        raise SchemaError(
            f"The {table} table lacks the columns {', '.join(missing_columns)}"
        )


def _to_arrow_table(rows: Iterable[Sequence], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows],
        to_arrow_schema(schema),
    )


def create_local_table(
    spark: SparkSession, rows: Iterable[Sequence], columns: ColumnTypes
) -> DataFrame:
    """Create a DataFrame from Python rows. The optimizer knows its size, and reading it needs no Python worker."""
    schema = StructType.fromDDL(to_ddl(columns))
    return spark.createDataFrame(_to_arrow_table(rows, schema), schema)


def create_lookup_table(
    spark: SparkSession, rows: Iterable[Sequence], columns: ColumnTypes
) -> DataFrame:
    """Create a DataFrame like :func:`create_local_table`, with a broadcast hint if it fits in ``BROADCAST_BYTES``."""
    schema = StructType.fromDDL(to_ddl(columns))
    arrow_table = _to_arrow_table(rows, schema)
    df = spark.createDataFrame(arrow_table, schema)
    return broadcast(df) if arrow_table.nbytes <= BROADCAST_BYTES else df
