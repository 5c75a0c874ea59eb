"""Tests for table storage, JSON files and scratch space."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from shoptrail.errors import MissingInputError
from shoptrail.session import run_concurrently
from shoptrail.sources import files, scratch
from shoptrail.sources.tables import read_table, write_table
from shoptrail.sources.versions import VersionedTable
from tests.support import rows


def make_failing_df(spark):
    return spark.range(8).selectExpr("IF(id = 7, raise_error('stopped'), id) AS id")


def test_read_table_raises_after_failed_write(spark, tmp_path):
    write_table(spark.range(3), str(tmp_path / "table"))
    with pytest.raises(Exception, match="stopped"):
        write_table(make_failing_df(spark), str(tmp_path / "table"))
    with pytest.raises(MissingInputError, match="no complete table"):
        read_table(spark, str(tmp_path / "table"))


def test_write_table_replaces_all_partitions_even_in_dynamic_overwrite_mode(
    spark, tmp_path, settings
):
    settings("spark.sql.sources.partitionOverwriteMode", "dynamic")
    for partition in (1, 2):
        write_table(
            spark.range(1).selectExpr("id", f"{partition} AS part"),
            str(tmp_path / "table"),
            ["part"],
        )
    assert rows(read_table(spark, str(tmp_path / "table"))) == [(0, 2)]


def test_write_table_does_not_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / "thesis.txt").write_text("the only copy")
    with pytest.raises(FileExistsError, match="thesis.txt"):
        write_table(spark.range(1), str(tmp_path))
    assert (tmp_path / "thesis.txt").exists()


def test_write_json_overwrites_unless_replace_is_false(spark, tmp_path):
    path = str(tmp_path / "a" / "note.json")
    files.write_json(spark, path, {"first": 1})
    files.write_json(spark, path, {"brand": "café 😀", "share": 0.1 + 0.2})
    with pytest.raises(Exception, match="already exists"):
        files.write_json(spark, path, {}, replace=False)
    assert files.read_json(spark, path) == {"brand": "café 😀", "share": 0.1 + 0.2}


def test_failed_replace_preserves_previous_version(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    with pytest.raises(MissingInputError):
        table.read()
    table.replace(spark.range(2), step=1)
    with pytest.raises(Exception, match="stopped"):
        table.replace(make_failing_df(spark), step=2)
    assert (table.notes(), rows(table.read())) == ({"step": 1}, [(0,), (1,)])
    table.replace(table.read().selectExpr("id + 5 AS id"), step=2)
    assert (table.notes(), rows(table.read())) == ({"step": 2}, [(5,), (6,)])


def test_appended_rows_are_merged_and_folders_are_reused(spark, tmp_path):
    table = VersionedTable(
        spark, str(tmp_path), lambda df: df.selectExpr("sum(id) AS id"), max_folders=2
    )
    for step in range(1, 12):
        table.append(spark.range(step, step + 1))
        assert rows(table.read()) == [(step * (step + 1) // 2,)]
    assert len(list(tmp_path.glob("data-*"))) <= 4


def test_compacting_small_appends_does_not_rewrite_large_folder(spark, tmp_path):
    table = VersionedTable(
        spark, str(tmp_path), lambda df: df.distinct(), max_folders=2
    )
    table.append(spark.range(100_000))
    base_files = set(tmp_path.glob("data-0/*"))
    for step in range(4):
        table.append(spark.range(-step, 0, numPartitions=1))
    commit = VersionedTable(spark, str(tmp_path)).journal.latest()
    assert (
        commit["version"],
        commit["folders"][0],
        set(tmp_path.glob("data-0/*")),
    ) == (5, "data-0", base_files)
    assert table.read().count() == 100_003


def test_scratch_folders_are_created_under_configured_shared_folder(spark):
    first_path, second_path = (
        scratch.create_scratch_folder(spark, "test") for _ in range(2)
    )
    assert first_path != second_path
    assert Path(first_path).parent == Path(scratch.shared_folder(spark))
    assert scratch.materialize(spark.range(3)).count() == 3


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_shared_folder_raises_on_cluster_without_checkpoint_dir(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_concurrent_actions_preserve_result_order_and_propagate_errors(spark):
    assert run_concurrently(spark, spark.range(5).count, spark.range(2).count) == [5, 2]
    with pytest.raises(Exception, match="stopped"):
        run_concurrently(spark, spark.range(5).count, make_failing_df(spark).collect)
