"""Tests for CSV export and import of trajectories. The malformed lines are synthetic."""

import csv

import pytest
from support import (
    INF,
    NAN,
    append_rows,
    assert_same_rows,
    create_df,
    collect_rows,
    read_table_rows,
)

from roadbeat.plans.feed.exchange import export_trajectories_csv, parse_csv_lines
from roadbeat.plans.stages.publish_stages import csv_export
from roadbeat.sources.trajectory_files import read_trajectories, write_csv

HEADER = "name,dn,orig,dest,t,link,x,s,v"
TEXTS = [
    "a,b",
    'q"x',
    '""',
    "back\\",
    '\\"',
    "two\nlines",
    "c\r\nd",
    " outer ",
    "#",
    "車",
    "name",
]


def test_csv_round_trip_handles_edge_case_strings_and_numbers(spark, tmp_path):
    rows = [
        (text, 5, text, "W", -5, text, 0.1 + 0.2, 1e-320, -INF) for text in TEXTS
    ] * 2
    row_with_blanks = ("1", 1, "", None, 2**40, "", NAN, None, 0.0)
    data_dir = append_rows(tmp_path, "trajectories", [*rows, row_with_blanks])
    out_dir = str(tmp_path / "out")
    export_trajectories_csv(spark, data_dir, out_dir)
    assert sorted(
        collect_rows(export_trajectories_csv(spark, data_dir, out_dir))
    ) == sorted([*rows, ("1", 1, None, None, 2**40, None, None, None, 0.0)])


def test_export_is_readable_by_stdlib_csv_reader(spark, small_data):
    lines = [
        line
        for (line,) in collect_rows(csv_export(spark, small_data))
        if line != HEADER
    ]
    assert sorted(
        (row[0], int(row[4]), len(row)) for row in csv.reader(lines)
    ) == sorted(
        (row[0], row[4], 9) for row in read_table_rows(small_data, "trajectories")
    )


def test_export_does_not_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    with pytest.raises(ValueError, match="notes.txt"):
        write_csv(create_df(spark, "trajectories", []), str(tmp_path))
    assert (tmp_path / "notes.txt").read_text() == "keep me"


@pytest.mark.parametrize("index", ["", "0,"])
def test_reads_csv_with_or_without_index_column(spark, tmp_path, index):
    csv_path = tmp_path / "run.csv"
    csv_path.write_text(f"{index[1:]}{HEADER}\r\n{index}7,5,E,W,10,EW,25.0,,50\r\n")
    assert_same_rows(
        read_trajectories(spark, str(csv_path), "csv"),
        [("7", 5, "E", "W", 10, "EW", 25.0, None, 50.0)],
    )


def test_malformed_lines_are_flagged_with_rejection_reason(spark):
    status_by_line = {
        '0," a,""b""",5,E,,10,EW,1e2,,.5': "ok",
        "1,a,5,E,W,10,EW,1,2": "field_count",
        "2,a,5,E,W,10,EW,1,2,3,": "field_count",
        "3,a,5.0,E,W,10,EW,1,2,3": "bad_number",
        "4,a,2147483648,E,W,10,EW,1,2,3": "bad_number",
        "5,,5,E,W,10,EW,NaN,2,3": "bad_number",
        "6,a,5,E,W,10,EW,1e999,2,3": "bad_number",
        "7,a,5,E,W,,EW,1,2,3": "missing_field",
    }
    lines = [
        ("f", line_no, line)
        for line_no, line in enumerate([f",{HEADER}", "", *status_by_line], 1)
    ]
    parsed = collect_rows(
        parse_csv_lines(create_df(spark, "trajectory_lines", lines)).orderBy("line_no")
    )
    assert parsed[0] == (
        "f",
        3,
        "ok",
        ' a,"b"',
        5,
        "E",
        None,
        10,
        "EW",
        100.0,
        None,
        0.5,
        None,
    )
    assert [(row[-1], row[2]) for row in parsed[1:]] == list(status_by_line.items())[1:]
