"""End-to-end tests for the ingest jobs, from CSV input to saved output. All lines are synthetic."""

import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from shoptrail.errors import InputError, MissingInputError, SchemaError
from shoptrail.plans import drop_folders, ingest
from shoptrail.plans.report import SavedReport
from shoptrail.sources import tables
from shoptrail.sources.event_files import list_event_files
from shoptrail.sources.files import list_subfolders
from shoptrail.sources.tables import read_table
from tests import two_months
from tests.support import HEADER, make_csv_line, make_raw_events, rows, write_lines


def report(workspace) -> dict:
    return json.loads(Path(workspace.report).read_text())


def list_parquet_files(workspace) -> set[Path]:
    return {
        file.relative_to(workspace.clean_events)
        for file in Path(workspace.clean_events).rglob("*.parquet")
    }


def list_partition_dirs(workspace) -> set[str]:
    return {str(file.parent) for file in list_parquet_files(workspace)}


def ingest_folders(spark, folders, workspace):
    return drop_folders.ingest_drop_folders(
        spark, folders, list_event_files(spark, folders), workspace
    )


def validate(spark, folder, workspace):
    event_files = list_event_files(spark, {"shop": str(folder)})
    return drop_folders.validate_drop_folders(spark, event_files, workspace).drop(
        "folder"
    )


def test_ingest_writes_partitioned_snappy_parquet_and_report(
    spark, tmp_path, workspace
):
    totals = ingest.ingest(spark, two_months.write(tmp_path / "in"), workspace)
    rejected_counts = {"unreadable_lines": 0, "dropped_rows": 3}
    assert totals == {
        "total_events": 6,
        "total_revenue": 811.0,
        "unique_users": 3,
        "unique_products": 5,
        **rejected_counts,
    }
    assert list_partition_dirs(workspace) == {"file_idx=0", "file_idx=1"}
    for file in list_parquet_files(workspace):
        assert (
            pq.read_metadata(workspace.clean_events / file)
            .row_group(0)
            .column(0)
            .compression
            == "SNAPPY"
        )

    saved_report = report(workspace)
    assert saved_report.items() >= totals.items()
    assert [entry["brand"] for entry in saved_report["revenue_by_brand"]] == [
        "acme",
        "unknown",
        "zeta",
    ]
    assert [entry["events"] for entry in saved_report["count_by_category"]] == [
        2,
        2,
        1,
        1,
    ]
    assert [entry["hour"] for entry in saved_report["hourly_stats"]] == list(range(24))
    assert [
        (entry["year"], entry["month"]) for entry in saved_report["monthly_stats"]
    ] == [(2019, 12), (2020, 1)]
    assert [entry["mean_price"] for entry in saved_report["price_bucket_stats"]] == [
        30,
        150.1667,
        300.5,
    ]
    entries = rows(SavedReport(spark, workspace.report).entries())
    assert ("month", "2020-01", 2, 1, 100, 100, None, None, None, None, None) in entries
    assert len(entries) == 1 + 3 + 4 + 24 + 2 + 3


def test_rerun_clears_stale_output_even_without_clean_rows(spark, tmp_path, workspace):
    ingest.ingest(spark, two_months.write(tmp_path / "first"), workspace)
    write_lines(
        tmp_path / "second" / "2019-Oct.csv",
        HEADER,
        make_csv_line(price=0),
        "not,a,valid,line",
    )
    totals = ingest.ingest(spark, str(tmp_path / "second"), workspace)
    assert {name: count for name, count in totals.items() if count} == {
        "unreadable_lines": 1,
        "dropped_rows": 1,
    }
    assert list_partition_dirs(workspace) == set()
    lengths = [
        len(report(workspace)[name])
        for name in ("revenue_by_brand", "hourly_stats", "price_bucket_stats")
    ]
    assert lengths == [0, 24, 3]


def test_ingest_raises_on_missing_files_and_invalid_headers(spark, tmp_path, workspace):
    with pytest.raises(MissingInputError, match="does not exist"):
        ingest.ingest(spark, str(tmp_path / "in"), workspace)
    write_lines(tmp_path / "in" / "notes.txt", "no events")
    with pytest.raises(MissingInputError, match="no CSV files"):
        ingest.ingest(spark, str(tmp_path / "in"), workspace)
    write_lines(tmp_path / "in" / "a.csv", "user_id,price", "1,2")
    with pytest.raises(SchemaError, match="a.csv"):
        ingest.ingest(spark, str(tmp_path / "in"), workspace)
    assert not Path(workspace.root).exists()


def test_reingest_overwrites_only_partition_of_resent_file(spark, tmp_path, workspace):
    ingest.ingest(spark, two_months.write(tmp_path / "in"), workspace)
    december_files = {
        file
        for file in list_parquet_files(workspace)
        if file.parent.name == "file_idx=0"
    }

    write_lines(
        tmp_path / "again" / "2020-Jan.csv",
        HEADER,
        make_csv_line(user_id=8),
        make_csv_line(user_id=9),
    )
    for _ in range(2):
        assert (
            ingest.reingest(spark, str(tmp_path / "again"), workspace)["total_revenue"]
            == 731
        )
    ordered_rows = rows(
        ingest.load_clean_events(spark, workspace), "event_seq", "user_id"
    )
    assert [user_id for _, user_id in ordered_rows] == [1, 1, 2, 4, 4, 8, 9]

    write_lines(tmp_path / "withdrawn" / "2020-Jan.csv", HEADER)
    ingest.reingest(spark, str(tmp_path / "withdrawn"), workspace)
    assert report(workspace)["total_events"] == 5
    assert december_files < list_parquet_files(workspace)

    write_lines(tmp_path / "stranger" / "2020-Feb.csv", HEADER)
    with pytest.raises(InputError, match="2020-Feb.csv"):
        ingest.reingest(spark, str(tmp_path / "stranger"), workspace)


def test_drop_folder_ingest_skips_invalid_headers_and_folders_without_csv(
    spark, tmp_path, workspace
):
    write_lines(tmp_path / "earlier" / "a.csv", HEADER, make_csv_line())
    ingest_folders(spark, {"gone": str(tmp_path / "earlier")}, workspace)

    drop_zone = tmp_path / "zone"
    write_lines(drop_zone / "001" / "a.csv", "user_id,price", "1,2")
    write_lines(
        drop_zone / "001" / "b.csv",
        HEADER,
        make_csv_line(),
        make_csv_line(),
        make_csv_line(product_id="", user_id=2),
    )
    write_lines(drop_zone / "idle" / "notes.txt", "no events")
    assert rows(
        ingest_folders(spark, list_subfolders(spark, str(drop_zone)), workspace)
    ) == [
        ("001", 0, "a.csv", 0, 0, 0, 0),
        ("001", 1, "b.csv", 3, 30, 2, 1),
    ]
    assert list_partition_dirs(workspace) == {"folder=001/file_idx=1"}
    assert report(workspace) == {
        "folders_without_csv": ["idle"],
        "unsound_headers": ["001/a.csv"],
    }


def test_validation_reconciles_line_counts_and_quarantines_raw_lines(
    spark, tmp_path, workspace, settings
):
    settings("spark.sql.files.maxPartitionBytes", 200)
    folder = tmp_path / "shop"
    malformed_line = make_csv_line(brand='"x ')
    write_lines(
        folder / "a.csv",
        HEADER,
        HEADER,
        make_csv_line(),
        "",
        make_csv_line(price=0),
        malformed_line,
        HEADER,
    )
    write_lines(folder / "b.csv", "user_id,price", "1,2")
    write_lines(folder / "c.csv", "", HEADER)
    write_lines(folder / "d.csv", HEADER)
    assert rows(validate(spark, folder, workspace)) == [
        ("a.csv", True, 5, 3, 1, 1),
        ("b.csv", False, 1, 1, 0, 0),
        ("c.csv", False, 1, 1, 0, 0),
        ("d.csv", True, 0, 0, 0, 0),
    ]
    assert rows(
        read_table(spark, workspace.unreadable_lines), "path", "reason", "line"
    ) == [
        ("a.csv", "bad_product_id", HEADER),
        ("a.csv", "bad_product_id", HEADER),
        ("a.csv", "broken_quoting", malformed_line),
        ("b.csv", "unsound_header", "1,2"),
        ("c.csv", "unsound_header", HEADER),
    ]


def test_files_in_csv_suffixed_folder_keep_their_own_paths(spark, tmp_path, workspace):
    folder = tmp_path / "shop"
    for path in (
        "a.csv",
        "b.csv/part-00000.txt",
        "2019-Oct.csv/part-00000.csv",
        "export 10:30.csv",
        "notes 10:30.txt",
    ):
        write_lines(folder / path, HEADER, make_csv_line())
    write_lines(folder / "2019-Oct.csv/part-00001.csv", "user_id,price", "1,2")
    assert rows(validate(spark, folder, workspace)) == [
        ("2019-Oct.csv/part-00000.csv", True, 1, 0, 0, 1),
        ("2019-Oct.csv/part-00001.csv", False, 1, 1, 0, 0),
        ("a.csv", True, 1, 0, 0, 1),
        ("export 10:30.csv", True, 1, 0, 0, 1),
    ]
    assert rows(
        ingest_folders(spark, {"shop": str(folder)}, workspace),
        "file_idx",
        "path",
        "events",
    ) == [
        (0, "2019-Oct.csv/part-00000.csv", 1),
        (1, "2019-Oct.csv/part-00001.csv", 0),
        (2, "a.csv", 1),
        (3, "export 10:30.csv", 1),
    ]


def test_interrupted_month_reingest_blocks_reads_until_retried(
    spark, tmp_path, workspace, monkeypatch
):
    ingest.save_clean_events(
        make_raw_events(spark, [{"file_idx": file_idx} for file_idx in range(4)]),
        workspace,
    )
    write_lines(
        tmp_path / "again" / "2019-Oct.csv",
        HEADER,
        make_csv_line(price="2e1"),
        make_csv_line(price="free"),
    )
    write_lines(tmp_path / "again" / "2019-Nov.csv", HEADER, "")
    write_lines(tmp_path / "again" / "2019-Dec.csv", "user_id,price", "1,2")
    write_lines(tmp_path / "again" / "old" / "2020-Jan.csv", HEADER)
    event_files = list_event_files(spark, {"again": str(tmp_path / "again")})

    def fail_on_partition_truncate(df, path, *args, write_table=tables.write_table):
        if "file_idx=" in path:
            raise RuntimeError("stopped")
        write_table(df, path, *args)

    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setattr(tables, "write_table", fail_on_partition_truncate)
        ingest.reingest_months(spark, event_files, workspace)
    with pytest.raises(MissingInputError, match="stopped; repeat it"):
        ingest.load_clean_events(spark, workspace)

    outcomes = rows(ingest.reingest_months(spark, event_files, workspace))
    assert outcomes[:4] == [
        (0, "replaced", 1),
        (1, "withdrawn", 0),
        (2, "refused", 0),
        (3, "kept", 0),
    ]
    assert rows(ingest.load_clean_events(spark, workspace), "file_idx", "price") == [
        (0, 20),
        (2, 10),
        (3, 10),
    ]
    assert report(workspace)["total_revenue"] == 40
