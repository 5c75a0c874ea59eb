"""Helpers for building small tables and for comparing results."""

import math
import os
from collections.abc import Callable, Iterable, Mapping
from functools import partial
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from shoptrail.queries.inputs import TABLE_SCHEMAS
from shoptrail.schemas import (
    CSV_COLUMNS,
    FEATURES,
    PROFILE_SCHEMA,
    RAW_EVENT_SCHEMA,
    Z_SCORE_COLUMNS,
    ColumnTypes,
)
from shoptrail.session import run_concurrently
from shoptrail.sources.tables import create_local_table

HEADER = ",".join(CSV_COLUMNS)

ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
}

# A synthetic event that passes all cleaning rules.
VALID_EVENT = {
    "file_idx": 0,
    "event_time": "2019-10-07 10:00:00 UTC",
    "event_type": "view",
    "product_id": 1,
    "category_id": 1,
    "category_code": "garden.tools",
    "brand": "acme",
    "price": 10.0,
    "user_id": 1,
    "user_session": "s1",
}


def get_data_folder(name: str) -> str:
    """Return the path to the named folder of generated tables."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def make_df(
    spark: SparkSession, records: Iterable[Mapping], columns: ColumnTypes
) -> DataFrame:
    """Create a DataFrame from records, filling missing fields with null."""
    return create_local_table(
        spark, [[record.get(name) for name in columns] for record in records], columns
    )


def make_event_records(overrides: Iterable[Mapping]) -> list[dict]:
    """Return one copy of ``VALID_EVENT`` per set of overrides, numbered sequentially."""
    return [
        {**VALID_EVENT, "event_seq": event_seq, **override}
        for event_seq, override in enumerate(overrides)
    ]


def make_raw_events(spark: SparkSession, overrides: Iterable[Mapping]) -> DataFrame:
    """Create a raw events DataFrame from :func:`make_event_records`."""
    return make_df(spark, make_event_records(overrides), RAW_EVENT_SCHEMA)


def make_profile_records(features: Iterable[Iterable]) -> list[dict]:
    """Return profile records with the given model features and user IDs starting at 0."""
    return [
        {"user_id": user_id, **dict(zip(FEATURES, row))}
        for user_id, row in enumerate(features)
    ]


def profiles(spark: SparkSession, **columns: Iterable) -> DataFrame:
    """Create a profiles DataFrame with the given columns, user IDs starting at 0 and nulls elsewhere."""
    indexed_rows = enumerate(zip(*columns.values()))
    return make_df(
        spark,
        [
            {"user_id": user_id, **dict(zip(columns, row))}
            for user_id, row in indexed_rows
        ],
        PROFILE_SCHEMA,
    )


def vectors(
    spark: SparkSession, points: np.ndarray, ids: Iterable[int] | None = None
) -> DataFrame:
    """Create a DataFrame of z-score vectors from points, zero-padded to eight dimensions."""
    points = np.asarray(points, dtype=float)
    padded = np.pad(points, [(0, 0), (0, len(Z_SCORE_COLUMNS) - points.shape[1])])
    vector_rows = zip(range(len(points)) if ids is None else ids, *padded.T)
    return create_local_table(
        spark,
        vector_rows,
        {"user_id": "bigint", **dict.fromkeys(Z_SCORE_COLUMNS, "double")},
    )


def write_parquet(path: Path, records: Iterable[Mapping], columns: ColumnTypes) -> None:
    """Write records as a single Parquet file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    schema = pa.schema({name: ARROW_TYPES[dtype] for name, dtype in columns.items()})
    pq.write_table(pa.Table.from_pylist(list(records), schema), path)


def write_data_folder(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Write all input tables to a data folder, leaving unspecified tables empty."""
    for name, columns in TABLE_SCHEMAS.items():
        write_parquet(folder / f"{name}.parquet", tables.get(name, []), columns)
    return str(folder)


def write_lines(path: Path, *lines: str) -> None:
    """Write lines to a text file, creating parent directories as needed."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")


def make_csv_line(**overrides: object) -> str:
    """Format ``VALID_EVENT`` as a CSV line in ``HEADER`` order, inserting any overrides verbatim."""
    return ",".join(str({**VALID_EVENT, **overrides}[name]) for name in CSV_COLUMNS)


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls first."""
    collected_rows = (df.select(*columns) if columns else df).collect()
    return sorted(
        map(tuple, collected_rows),
        key=lambda row: [(value is not None, value) for value in row],
    )


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a DuckDB statement against the tables in a data folder and return the result."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return pa.table(connection.sql(statement))


def _sorted_columns(table: pa.Table) -> list[pa.Array]:
    is_float = [pa.types.is_floating(dtype) for dtype in table.schema.types]
    exact_columns_first = sorted(
        zip(is_float, range(len(is_float)), table.column_names)
    )
    sorted_table = table.sort_by(
        [(name, "ascending") for _, _, name in exact_columns_first]
    )
    return [sorted_table[name].combine_chunks() for name in table.column_names]


def assert_same_rows(
    actual: DataFrame, expected: DataFrame | pa.Table, tolerance: float = 1e-9
) -> None:
    """Assert that columns, types and rows match, ignoring row order and comparing floats within ``tolerance``."""
    actual = actual.toArrow()
    expected = expected.toArrow() if isinstance(expected, DataFrame) else expected
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert len(actual) == len(expected)
    for name, actual_col, expected_col in zip(
        actual.column_names, _sorted_columns(actual), _sorted_columns(expected)
    ):
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null() == expected_col.is_null(), name
            actual_col, expected_col = (
                column.fill_null(math.nan).to_numpy()
                for column in (actual_col, expected_col)
            )
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=tolerance, atol=tolerance, err_msg=name
            )
        elif actual_col != expected_col:
            differences = [
                pair
                for pair in zip(actual_col.to_pylist(), expected_col.to_pylist())
                if pair[0] != pair[1]
            ]
            raise AssertionError(
                f"{name} differs in {len(differences)} rows, such as {differences[:5]}"
            )


def assert_matches_sql(
    spark: SparkSession, query: Callable, statement: str, *data_dirs: str
) -> None:
    """Assert that a query returns the same rows as a DuckDB statement, checking all data folders concurrently."""

    def compare_results(data_dir: str) -> None:
        try:
            assert_same_rows(query(spark, data_dir), run_sql(statement, data_dir))
        except Exception as exc:
            exc.add_note(f"on the tables in {data_dir}")
            raise

    run_concurrently(
        spark, *(partial(compare_results, data_dir) for data_dir in data_dirs)
    )
