"""Tests for discovering and reading CSV exports. All lines, including malformed ones, are synthetic."""

import csv
import gzip
import io

from hypothesis import HealthCheck, given
from hypothesis import settings as examples
from hypothesis import strategies as st

from shoptrail.functions.labels import NULL_MARKERS
from shoptrail.schemas import CSV_COLUMNS
from shoptrail.sources import files
from shoptrail.sources.event_csv import EventCsvReader
from shoptrail.sources.event_files import discover_files, list_event_files
from shoptrail.sources.text_files import TextFileReader
from tests.support import VALID_EVENT, HEADER, make_csv_line, rows, write_lines
from tests.usage import collect_completed_stages


def discover_indexed_paths(spark, folder):
    return [
        (export.file_idx, export.path)
        for export in discover_files(
            spark, list_event_files(spark, {"in": str(folder)})
        )
    ]


def exports(spark, folder, **options):
    return EventCsvReader(
        spark, list_event_files(spark, {"in": str(folder)}, **options)
    )


def get_values_in_event_order(df, column):
    return [value for _, value in rows(df, "event_seq", column)]


def test_discovery_prefers_monthly_files_in_chronological_order(spark, tmp_path):
    for path in [
        "2020-Jan.csv",
        "2019-Dec.csv",
        "2019-Oct.csv",
        "other.csv",
        "old/2019-Nov.csv",
        "2020-feb.csv",
    ]:
        write_lines(tmp_path / path)
    assert discover_indexed_paths(spark, tmp_path) == [
        (0, "2019-Oct.csv"),
        (1, "2019-Dec.csv"),
        (2, "2020-Jan.csv"),
    ]


def test_discovery_falls_back_to_all_csv_files_sorted_by_path(spark, tmp_path):
    for path in [
        "w-2.csv",
        "w-10.csv",
        "w/2019-Oct.csv",
        "Z.csv",
        "x.CSV",
        "x.csv.tmp",
    ]:
        write_lines(tmp_path / path)
    assert discover_indexed_paths(spark, tmp_path) == list(
        enumerate(["Z.csv", "w-10.csv", "w-2.csv", "w/2019-Oct.csv"])
    )


def test_columns_are_resolved_by_header_name(spark, tmp_path):
    reordered_lines = [
        ",".join(["note", *reversed(line.split(","))])
        for line in (HEADER, make_csv_line())
    ]
    write_lines(tmp_path / "backwards.csv", *reordered_lines)
    write_lines(
        tmp_path / "quoted.csv", HEADER.replace("brand", '"brand"'), make_csv_line()
    )
    (tmp_path / "windows.csv").write_bytes(
        f"{HEADER}\r\n{make_csv_line()}".encode("utf-8-sig")
    )
    assert (
        rows(exports(spark, tmp_path).events(), *CSV_COLUMNS)
        == [tuple(map(VALID_EVENT.get, CSV_COLUMNS))] * 3
    )


def test_file_with_invalid_header_yields_no_rows(spark, tmp_path):
    headers = [
        HEADER.replace(",price", ""),
        f"{HEADER},price",
        HEADER.upper(),
        f" {HEADER}",
        f'"{HEADER}',
        "",
    ]
    for index, header in enumerate(headers):
        write_lines(tmp_path / f"{index}.csv", header, make_csv_line())
    write_lines(tmp_path / "no-bytes.csv")
    reader = exports(spark, tmp_path)
    assert rows(reader.files(), "header_ok") == [(False,)] * 7
    assert rows(reader.events()) == []


def test_malformed_lines_are_tagged_with_rejection_reason(spark, tmp_path):
    reason_by_line = {
        HEADER: "bad_product_id",
        f"{make_csv_line()},": "too_many_fields",
        make_csv_line(brand='"open'): "broken_quoting",
        make_csv_line(brand='"a"b'): "broken_quoting",
        make_csv_line(brand='a"b'): None,
        make_csv_line(product_id=2**63): "bad_product_id",
        make_csv_line(category_id="1.0"): "bad_category_id",
        **{
            make_csv_line(user_id=text): "bad_user_id"
            for text in [" 1", "1 ", "1\t", "1 1", "-", "--1", "1e3", "1L", "١"]
        },
        make_csv_line(price='"12,50"'): "bad_price",
        make_csv_line(price="1e"): "bad_price",
        make_csv_line(price="inf"): "bad_price",
        make_csv_line(price="1d"): "bad_price",
        make_csv_line(price="-.5", product_id=-(2**63), user_id='"007"'): None,
        make_csv_line(price="NaN", user_id='"NA"'): None,
        "too,1": None,
        " ": None,
    }
    write_lines(tmp_path / "a.csv", *reason_by_line, "")
    assert get_values_in_event_order(
        exports(spark, tmp_path).lines(), "problem"
    ) == list(reason_by_line.values())


def test_parses_prices_in_scientific_notation(spark, tmp_path):
    write_lines(
        tmp_path / "a.csv",
        HEADER,
        make_csv_line(price="1.0E7"),
        make_csv_line(price="5e-4"),
    )
    assert get_values_in_event_order(exports(spark, tmp_path).events(), "price") == [
        1e7,
        5e-4,
    ]


def test_quotes_in_unquoted_fields_are_literal(spark, tmp_path):
    brands = {'a""b': 'a""b', ' "x': ' "x', '5"': '5"', '"""a"""""': '"a""', '""': None}
    write_lines(
        tmp_path / "a.csv",
        HEADER,
        *(make_csv_line(category_code='"x""y"', brand=brand) for brand in brands),
    )
    assert get_values_in_event_order(
        exports(spark, tmp_path).events(), "brand"
    ) == list(brands.values())


@examples(
    max_examples=5,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(st.lists(st.text(' ",\\\tNAé😀'), min_size=40, max_size=40))
def test_text_round_trips_through_standard_csv_quoting(spark, tmp_path_factory, brands):
    brands = [*brands, '",' * 20_000]
    buffer = io.StringIO()
    writer = csv.DictWriter(buffer, CSV_COLUMNS, extrasaction="ignore")
    writer.writeheader()
    writer.writerows({**VALID_EVENT, "brand": brand} for brand in brands)
    folder = tmp_path_factory.mktemp("quoting")
    write_lines(folder / "a.csv", buffer.getvalue())
    expected = [None if brand in NULL_MARKERS else brand for brand in brands]
    assert (
        get_values_in_event_order(exports(spark, folder).events(), "brand") == expected
    )


def test_reads_hidden_files_and_paths_with_special_characters(spark, tmp_path):
    paths = [
        "_first.csv",
        ".second.csv",
        "_old/a.csv",
        "a [1]{x}*?.csv",
        "50%20 é+#.csv",
        "day=1/a,b.csv",
    ]
    paths += ["export 10:30.csv", "10:30/_50% é.csv"]
    write_lines(tmp_path / "notes 10:30.txt", "no events")
    for path in paths:
        write_lines(tmp_path / path, HEADER, make_csv_line())
    assert rows(exports(spark, tmp_path).events(), "path") == sorted(zip(paths))


def test_event_seq_preserves_line_order_across_splits_parts_and_files(
    spark, tmp_path, settings
):
    settings("spark.sql.files.maxPartitionBytes", 1500)
    settings("spark.sql.files.openCostInBytes", 0)
    users_by_path = {
        "a.csv": range(200),
        "b.csv/part-00000": range(200, 203),
        "b.csv/part-00001-x.csv": range(203, 260),
    }
    for path, user_ids in users_by_path.items():
        write_lines(
            tmp_path / path,
            HEADER,
            *(make_csv_line(user_id=user_id) for user_id in user_ids),
        )
    (tmp_path / "b.csv/part-00002.csv.gz").write_bytes(
        gzip.compress(f"{HEADER}\n{make_csv_line(user_id=260)}".encode())
    )
    events_df = exports(spark, tmp_path, in_parts=True).events()
    assert events_df.rdd.getNumPartitions() > 5
    assert get_values_in_event_order(events_df, "user_id") == list(range(261))
    assert len(set(rows(events_df, "event_seq"))) == 261
    assert set(rows(events_df, "path")) == {("a.csv",), ("b.csv",)}


def test_header_read_scans_only_start_of_large_files(spark, tmp_path):
    sizes = {
        "a.csv": 20_000_000,
        "b.csv": 1_153_433,
        "_c.csv": 1_153_434,
        "d.csv": 2 << 20,
        "e.csv": 100,
    }
    for name, size in sizes.items():
        (tmp_path / name).write_text(
            (f"{name}\n" + f"{'x' * 99}\n" * (size // 100 + 1))[:size]
        )
    (tmp_path / "f.csv.gz").write_bytes(
        gzip.compress(b"f.csv.gz\n" + b"x" * 1_300_000, compresslevel=0)
    )
    reader = TextFileReader(spark, files.walk(spark, str(tmp_path)))
    headers = {}
    stages = collect_completed_stages(
        spark, lambda: headers.update(reader.first_lines())
    )
    assert {file.path: line for file, line in headers.items()} == {
        name: name for name in [*sizes, "f.csv.gz"]
    }
    assert sum(stage.inputBytes() for stage in stages) < 8_000_000
