"""Tests for the command-line interface. All events are synthetic."""

import json
from pathlib import Path

import pytest

from shoptrail import cli
from shoptrail.plans import profiling
from shoptrail.schemas import PROFILE_SCHEMA, RAW_EVENT_SCHEMA
from tests import two_months
from tests.support import (
    HEADER,
    make_csv_line,
    make_event_records,
    rows,
    write_lines,
    write_parquet,
)


@pytest.fixture
def command(spark, capsys):
    """Return a helper that runs a CLI command, asserts that it succeeds and returns its stdout."""

    def run(*args: object) -> str:
        assert cli.main(list(map(str, args))) == 0
        return capsys.readouterr().out

    return run


def test_run_and_downstream_commands_end_to_end(spark, command, tmp_path, workspace):
    input_dir = two_months.write(tmp_path / "in")
    workspace_args = ["--workspace", workspace.root]
    options = ["--exact-profiles", "--segments", 2]
    summary = json.loads(
        command("run", "--input", input_dir, *workspace_args, *options)
    )
    assert (
        summary["total_events"],
        sum(summary["segment_sizes"]),
        summary["n_segments"],
    ) == (6, 3, 2)
    assert rows(profiling.load_profiles(spark, workspace), "user_id", "avg_price")[
        0
    ] == (1, 150)

    command("audiences", *workspace_args)
    assert {folder.name for folder in Path(workspace.audiences).glob("segment=*")} == {
        "segment=0",
        "segment=1",
    }
    assert json.loads(command("add-season", "winter", *workspace_args)) == {
        "added": True,
        "seasons": ["winter"],
    }
    views = json.loads(command("dashboard", *workspace_args, "--segment", 1))
    assert spark.read.parquet(views["segment_radar"]).count() == 2

    write_parquet(
        tmp_path / "new" / "a.parquet",
        [{"user_id": 777, "frequency": 2}],
        PROFILE_SCHEMA,
    )
    assert "777" in command("score", "--input", tmp_path / "new", *workspace_args)

    assert json.loads(command("run", *workspace_args, "--resume")) == {}
    write_lines(tmp_path / "again" / "2020-Jan.csv", HEADER, make_csv_line(user_id=9))
    command("reingest", "--input", tmp_path / "again", *workspace_args)
    resumed = json.loads(command("run", *workspace_args, "--resume"))
    assert (
        resumed["profiled_users"],
        resumed["segmented_users"],
        "ingest_seconds" in resumed,
    ) == (4, 4, False)


@pytest.mark.parametrize("name", ["drop-folders", "validate"])
def test_drop_zone_commands_list_every_file(command, tmp_path, workspace, name):
    two_months.write(tmp_path / "zone" / "shop")
    output = command(name, "--input", tmp_path / "zone", "--workspace", workspace.root)
    assert all(path in output for path in two_months.EXPORTS)


def test_stream_processes_available_files_and_prints_result(
    command, tmp_path, workspace
):
    write_parquet(
        tmp_path / "inbox" / "a.parquet",
        make_event_records([{"price": 12.25}] * 2),
        RAW_EVENT_SCHEMA,
    )
    assert "24.5" in command(
        "stream",
        "global-kpis",
        "--input",
        tmp_path / "inbox",
        "--workspace",
        workspace.root,
    )


def test_audiences_from_streamed_events_include_every_user(
    spark, command, tmp_path, workspace
):
    events = make_event_records(
        {"user_id": user_id, "price": 1.0 + user_id % 7} for user_id in range(2100)
    )
    write_parquet(tmp_path / "inbox" / "a.parquet", events, RAW_EVENT_SCHEMA)
    command(
        "stream",
        "clean-events",
        "--input",
        tmp_path / "inbox",
        "--workspace",
        workspace.root,
    )
    command(
        "run", "--workspace", workspace.root, "--phase", "profile", "--phase", "segment"
    )
    command("audiences", "--workspace", workspace.root)
    assert spark.read.parquet(workspace.audiences).count() == 2100


def test_query_prints_or_saves_result(spark, command, odd, tmp_path):
    assert "price_bucket" in command("query", "price_bucket_stats", "--input", odd)
    command("query", "hourly_stats", "--input", odd, "--output", tmp_path / "hours")
    assert spark.read.parquet(str(tmp_path / "hours")).count() == 24


def test_user_errors_exit_with_message_and_nonzero_code(spark, workspace, caplog):
    assert cli.main(["run", "--workspace", workspace.root, "--phase", "profile"]) == 1
    assert "no complete table" in caplog.text
    with pytest.raises(SystemExit, match="2"):
        cli.main(["run", "--workspace", workspace.root, "--phase", "paint"])
