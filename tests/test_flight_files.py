"""Test parsing and loading of raw flight lines. The malformed lines are synthetic."""

import gzip
from datetime import date

import pytest

from flightlens.analytics import punctuality, traffic
from flightlens.jobs.loading import load_flight_lines
from flightlens.sources.flight_files import parse_flights, read_flight_files, read_lines
from tests.support import read_text_lines, collect_sorted_tuples

FLIGHT_DATE = date(2008, 3, 8)
CLEAN_LINE = '2008-03-08,,AA,,JFK,,ORD,,"0800",,0,,0,0'
CLEAN_ROW = (FLIGHT_DATE, "AA", "JFK", "ORD", "0800", 0, 0, 0)
NULL_ROW = (None,) * 8
EXPECTED_ROWS_BY_LINE = {
    CLEAN_LINE: CLEAN_ROW,
    '2008-03-08,,"AA",,"JFK",," ORD ",,0800,,+0,,0.0,"0"': CLEAN_ROW,
    '2008-03-08,,AA,,JFK,"New York, NY",ORD, "Chicago, IL" ,"0800",,0,,0,0': CLEAN_ROW,
    '\t2008-03-08,, AA ,,\tJFK ,, ORD ,, "0800" ,, -0.00 ,,0,0,extra,"more, text': CLEAN_ROW,
    CLEAN_LINE + "," + "long, remark" * 5000: CLEAN_ROW,
    "Date,,Carrier,,From,,To,,Time,,Dep,,Leg,Arr": (
        None,
        "Carrier",
        "From",
        "To",
        *NULL_ROW[4:],
    ),
    "garbage": NULL_ROW,
    "2008-03-08,,AA,,JFK": (*CLEAN_ROW[:3], *NULL_ROW[3:]),
    '2008-03-08,,AA,,"JFK,,ORD,,0800,,0,,0,0': (
        FLIGHT_DATE,
        "AA",
        "JFK,,ORD,,0800,,0,,0,0",
        *NULL_ROW[3:],
    ),
    '2008-03-08,,AA,,JFK,,ORD,,"0800",,,,,': (*CLEAN_ROW[:5], None, None, None),
    '2008-02-30,,"",,jfk,,ORD,,"2401",,NaN,,Infinity,7d': (
        None,
        None,
        "jfk",
        "ORD",
        *NULL_ROW[4:],
    ),
    '2008-3-8,,AA,,JFK,,ORD,,"2400",,-5.50,,.5,7': (
        None,
        "AA",
        "JFK",
        "ORD",
        "2400",
        -5.5,
        0.5,
        7,
    ),
}


def make_lines_df(spark, lines):
    rows = [("a.csv", line) for line in lines]
    return spark.createDataFrame(rows, "file_name string, raw_line string")


def test_parses_each_field_independently(spark):
    flights = parse_flights(
        make_lines_df(spark, [*EXPECTED_ROWS_BY_LINE, "", " \t"]), keep=["raw_line"]
    )
    assert {row[0]: row[1:] for row in flights.collect()} == EXPECTED_ROWS_BY_LINE


def test_parsing_column_subset_returns_same_values(spark):
    flights = parse_flights(
        make_lines_df(spark, EXPECTED_ROWS_BY_LINE),
        ["origin", "dest"],
        keep=["raw_line"],
    )
    expected = {line: values[2:4] for line, values in EXPECTED_ROWS_BY_LINE.items()}
    assert {row[0]: row[1:] for row in flights.collect()} == expected


def test_normalizes_negative_zero(spark):
    flights = parse_flights(make_lines_df(spark, [",,,,,,,,,,-0.00"]))
    assert str(flights.first().dep_delay) == "0.0"


def test_malformed_line_counts_once_in_error_bucket(spark):
    flights = parse_flights(
        make_lines_df(spark, [CLEAN_LINE, "garbage", "2008-03-08,,AA,,JFK"])
    )
    movements = traffic.airport_traffic(flights, on_malformed="bucket")
    departures = punctuality.origin_carrier_counts(flights, on_malformed="bucket")
    assert collect_sorted_tuples(traffic.airport_traffic(flights)) == [
        ("JFK", 2),
        ("ORD", 1),
    ]
    assert collect_sorted_tuples(movements) == [("JFK", 2), ("ORD", 1), ("error", 2)]
    assert collect_sorted_tuples(departures) == [
        ("JFK", "AA", 1),
        ("error", "error", 2),
    ]


def test_reads_gzip_files_and_crlf_line_endings(spark, tmp_path):
    (tmp_path / "a.csv.gz").write_bytes(gzip.compress(f"{CLEAN_LINE}\n".encode()))
    (tmp_path / "b.csv").write_bytes(f"{CLEAN_LINE}\r\n{CLEAN_LINE}".encode())
    assert (
        collect_sorted_tuples(read_flight_files(spark, str(tmp_path)))
        == [CLEAN_ROW] * 3
    )
    file_names = read_lines(spark, str(tmp_path)).select("file_name")
    assert collect_sorted_tuples(file_names) == [("a.csv.gz",), ("b.csv",), ("b.csv",)]


def test_headers_can_be_skipped(spark, tmp_path):
    for name in ("a.csv", "b.csv"):
        (tmp_path / name).write_text(
            "\n".join(["Date,,Carrier", *EXPECTED_ROWS_BY_LINE])
        )
    lines = read_lines(spark, str(tmp_path), header=True)
    assert collect_sorted_tuples(lines) == sorted(
        (name, line) for name in ("a.csv", "b.csv") for line in EXPECTED_ROWS_BY_LINE
    )


def test_every_nonblank_line_is_loaded_or_quarantined(spark, tmp_path):
    unparseable_lines = ["  garbage ", ",,,,", ",,,,"]
    lines = make_lines_df(
        spark, [CLEAN_LINE, CLEAN_LINE, ",,AA", "", *unparseable_lines]
    )
    loaded_df = load_flight_lines(lines, f"{tmp_path}/load").select(
        "carrier", "raw_line"
    )

    assert collect_sorted_tuples(loaded_df) == [
        ("AA", None),
        ("AA", None),
        ("AA", ",,AA"),
    ]
    assert (
        sorted(read_text_lines(tmp_path / "load" / "quarantine")) == unparseable_lines
    )
    assert sorted(entry.name for entry in tmp_path.glob("*/*")) == [
        "flights",
        "quarantine",
    ]
    with pytest.raises(FileExistsError):
        load_flight_lines(lines, f"{tmp_path}/load")


@pytest.mark.parametrize(("line", "loaded"), [(CLEAN_LINE, 1), ("garbage", 0)])
def test_loading_writes_both_outputs_even_if_one_is_empty(
    spark, tmp_path, line, loaded
):
    assert (
        load_flight_lines(make_lines_df(spark, [line]), f"{tmp_path}/load").count()
        == loaded
    )
    assert read_lines(spark, f"{tmp_path}/load/quarantine").count() == 1 - loaded
