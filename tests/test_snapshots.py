"""Tests for selecting and parsing raw files. The malformed inputs here are synthetic."""

import csv
import hashlib
import io
import random
from itertools import batched

import pytest
from pyspark.errors import PythonException

from spreadloom.errors import MissingDataError
from spreadloom.operators import snapshots
from spreadloom.plans.files import read_series_csv
from spreadloom.sources import raw_folder, task_folders
from spreadloom.sources.inputs import read_input
from tests.helpers import (
    make_csv_text,
    nth_day,
    make_mounted_session,
    make_raw_files,
    collect_sorted_rows,
    table,
)


def parse_lines(spark, *contents, date_formats=()):
    files_df = make_raw_files(
        spark, *[(f"{n:03}", "latest.csv", text) for n, text in enumerate(contents)]
    )
    return snapshots.explode_file_lines(snapshots.parse_files(files_df, date_formats))


def test_choose_files_picks_max_source_prefixed_name_and_falls_back_to_latest(spark):
    names_by_source = {
        "A": ["A_20240601.csv", "A_20240603.csv", "latest.csv"],
        "B": [
            "latest.csv",
            "notes.csv",
            "b_20240601.csv",
            "B_20240601.CSV",
            "Bx_1.csv",
        ],
        "C": ["C_20240603.csv", "C_backup.csv"],
        "D": ["notes.csv"],
    }
    files = [
        (source, name, "")
        for source, names in names_by_source.items()
        for name in names
    ]
    selected_df = snapshots.choose_files(make_raw_files(spark, *files))
    assert collect_sorted_rows(selected_df, "source_id", "file_name") == [
        ("A", "A_20240603.csv"),
        ("B", "latest.csv"),
        ("C", "C_backup.csv"),
    ]


def test_columns_are_resolved_from_each_file_header(spark):
    headers = ["observation_date,X", "X,DATE,note", "day,X,Y", "date,DATE,X", "DATE"]
    lines_df = parse_lines(spark, *[f"{header}\na,b,c" for header in headers])
    actual = collect_sorted_rows(
        lines_df, "source_id", "date_column", "value_column", "date_text", "value_text"
    )
    assert [row[1:] for row in actual] == [
        ("observation_date", "X", "a", "b"),
        ("DATE", "X", "b", "a"),
        ("day", "X", "a", "b"),
        ("DATE", "date", "b", "a"),
    ]


def test_fields_round_trip_through_csv_module_quoting(spark):
    rng = random.Random(3)
    fields = ["".join(rng.choices('a,"é \\', k=rng.randrange(5))) for _ in range(1200)]
    rows = list(batched(fields, 3))
    buffer = io.StringIO()
    csv.writer(buffer).writerows([["x", "y", "DATE"], *rows[:200]])
    csv.writer(buffer, quoting=csv.QUOTE_ALL, lineterminator="\n").writerows(rows[200:])
    actual = collect_sorted_rows(
        parse_lines(spark, buffer.getvalue()), "line_no", "date_text", "value_text"
    )
    assert actual == [
        (n, z or None, x or None) for n, (x, _, z) in enumerate(rows, start=1)
    ]


def test_parses_only_finite_decimal_numbers(spark):
    valid_values = {
        "1.5": 1.5,
        "+0.5": 0.5,
        ".75": 0.75,
        "2.": 2.0,
        "125e-2": 1.25,
        " -1E2 ": -100.0,
    }
    invalid_values = [
        "NA",
        "NaN",
        "inf",
        "Infinity",
        "1e999",
        "1.5d",
        "2f",
        '"1,000"',
        "0x1p3",
        "\t1",
        "١",
    ]
    lines_df = parse_lines(
        spark, make_csv_text(*valid_values, "", ".", " ", *invalid_values)
    )
    assert [
        row[1:] for row in collect_sorted_rows(lines_df, "line_no", "value", "verdict")
    ] == [
        *[(value, "ok") for value in valid_values.values()],
        *[(None, "missing")] * 3,
        *[(None, "bad_value")] * len(invalid_values),
    ]


def test_parses_only_valid_iso_dates_unless_extra_format_is_given(spark):
    date_strings = [
        " 2024-01-02 ",
        "01/03/2024",
        "2024-02-30",
        "2024-06",
        "2024-1-2",
        "0000-01-01",
        "",
    ]
    content = "DATE,X\n" + "".join(f"{text},1\n" for text in date_strings)
    strict = collect_sorted_rows(parse_lines(spark, content), "line_no", "obs_date")
    lenient = collect_sorted_rows(
        parse_lines(spark, content, date_formats=["MM/dd/yyyy"]), "line_no", "obs_date"
    )
    assert [parsed for _, parsed in strict] == [nth_day(2), *[None] * 6]
    assert [parsed for _, parsed in lenient] == [nth_day(2), nth_day(3), *[None] * 5]


def test_oversized_and_malformed_lines_do_not_raise(spark):
    lines = [
        '"' + 'x""' * 100_000,
        "9" * 300_000 + "x,1",
        "1," + "9" * 300_000 + "x",
        '"',
        ',"a"b',
    ]
    parsed_df = parse_lines(spark, "DATE,X\n" + "\n".join(lines))
    assert collect_sorted_rows(parsed_df, "verdict", "value") == [
        *[("bad_date", None)] * 4,
        ("bad_date", 1.0),
    ]


def test_raw_folder_round_trips_all_files_including_empty_ones(
    spark, odd_dir, tmp_path
):
    files_df = read_input(spark, odd_dir, "snapshot_files")
    root = str(tmp_path / "raw")
    result_df = raw_folder.write_files(files_df, root)
    is_valid_source = (
        "source_id NOT IN ('', '.', '..') AND NOT contains(source_id, '/')"
    )
    assert result_df.filter(f"(status = 'written') != ({is_valid_source})").isEmpty()
    files_df = files_df.filter(is_valid_source)
    listing_df = raw_folder.list_files(raw_folder.list_sources(spark, root), root)
    columns = ["source_id", "file_name", "content"]
    assert collect_sorted_rows(
        raw_folder.read_files(listing_df, root), *columns
    ) == collect_sorted_rows(files_df, *columns)
    selected_df = raw_folder.read_files(snapshots.choose_files(listing_df), root)
    assert collect_sorted_rows(selected_df, *columns) == collect_sorted_rows(
        snapshots.choose_files(files_df), *columns
    )
    from_folder_df = read_series_csv(spark, odd_dir, raw_root=root)
    assert collect_sorted_rows(from_folder_df) == collect_sorted_rows(
        read_series_csv(spark, odd_dir).filter(is_valid_source)
    )


def test_unsafe_names_are_rejected_and_safe_names_are_preserved(spark, tmp_path):
    unsafe_names = [
        "",
        ".",
        "..",
        "../../escaped.csv",
        "a\\b",
        "c:",
        "line\n",
        "\x7f",
        "é" * 128,
    ]
    safe_names = ["a%2Fb", " é #?*[x] ", ".hidden", "_x.crc", "x" * 255]
    files = [
        file
        for n in unsafe_names + safe_names
        for file in [(n, "f", "\ufeffx\r\n"), ("A", n, "")]
    ]
    root = str(tmp_path / "raw 100%")
    result_df = raw_folder.write_files(make_raw_files(spark, *files), root)
    assert [path.name for path in tmp_path.iterdir()] == ["raw 100%"]
    rejected = collect_sorted_rows(
        result_df.filter("status = 'refused'"), "source_id", "file_name", "sha256"
    )
    assert rejected == sorted(
        (*file[:2], None) for file in files[: 2 * len(unsafe_names)]
    )
    listing_df = raw_folder.list_files(raw_folder.list_sources(spark, root), root)
    actual = collect_sorted_rows(
        raw_folder.read_files(listing_df, root), "source_id", "file_name", "content"
    )
    assert actual == sorted(files[2 * len(unsafe_names) :])


def test_reexport_overwrites_matching_files_and_keeps_others(spark, tmp_path):
    raw_folder.write_files(
        make_raw_files(spark, ("A", "a", "old"), ("A", "b", "stays")), str(tmp_path)
    )
    result_df = raw_folder.write_files(
        make_raw_files(spark, ("A", "a", "é")), str(tmp_path)
    )
    assert collect_sorted_rows(result_df) == [
        ("A", "a", "written", 2, hashlib.sha256("é".encode()).hexdigest())
    ]
    actual = {
        path.name: path.read_text() for path in tmp_path.rglob("*") if path.is_file()
    }
    assert actual == {"a": "é", "b": "stays"}


def test_tasks_resolve_schemeless_path_against_default_filesystem(spark, tmp_path):
    session = make_mounted_session(spark, "/store", tmp_path)
    raw_folder.write_files(
        make_raw_files(session, ("A", "latest.csv", "x")), "/store/raw"
    )
    assert (tmp_path / "raw" / "A" / "latest.csv").read_text() == "x"
    assert collect_sorted_rows(raw_folder.list_sources(session, "/store/raw")) == [
        ("A",)
    ]


def test_arrow_uri_maps_hadoop_schemes_and_rejects_unsupported_ones():
    assert (
        task_folders.arrow_uri("s3a://example-bucket/raw") == "s3://example-bucket/raw"
    )
    assert (
        task_folders.arrow_uri("hdfs://host.invalid:8020/raw")
        == "hdfs://host.invalid:8020/raw"
    )
    assert task_folders.arrow_uri("file:/a%20b") == "file:///a%20b"
    with pytest.raises(ValueError, match="cannot open"):
        task_folders.arrow_uri("ftp://host.invalid/raw")


def test_tasks_reject_folder_not_shared_with_driver(spark, tmp_path, monkeypatch):
    original_arrow_uri = task_folders.arrow_uri
    monkeypatch.setattr(
        task_folders, "arrow_uri", lambda uri: f"{original_arrow_uri(uri)}-elsewhere"
    )
    with pytest.raises(PythonException, match="all executors share"):
        raw_folder.write_files(
            make_raw_files(spark, ("A", "latest.csv", "x")), str(tmp_path / "ours")
        )
    assert [path.name for path in tmp_path.rglob("*")] == ["ours"]


def test_missing_source_folder_lists_no_files_but_missing_root_raises(spark, tmp_path):
    sources_df = table(spark, "source_id string", [("A",)])
    assert raw_folder.list_files(sources_df, str(tmp_path)).isEmpty()
    with pytest.raises(MissingDataError):
        raw_folder.list_sources(spark, str(tmp_path / "nowhere"))
