"""Agency CSV files with differing columns, quoted line breaks and odd cells."""

from __future__ import annotations

import csv
import random

import pytest

from stopcounts.functions.text import snake_case_name
from stopcounts.plans.jobs import combine_csv
from stopcounts.sources.csv import csv_headers, csv_records, read_agency_csv


def write(path, text: str) -> str:
    path.write_bytes(text.encode())
    return str(path)


def test_values_follow_their_column_name(spark, tmp_path):
    one = write(tmp_path / "one.csv", "Stop,Ons,Offs\nA,10,20\n")
    two = write(tmp_path / "two.csv", "Stop,Offs,Ons,Note\nB,30,40,x\nC,,5\nD,1,2,y,beyond\n")
    got = {r.Stop: r.asDict() for r in read_agency_csv(spark, [one, two]).collect()}
    assert got["A"] == {"Stop": "A", "Ons": "10", "Offs": "20", "Note": None, "src_file": "one.csv"}
    assert got["B"] == {"Stop": "B", "Ons": "40", "Offs": "30", "Note": "x", "src_file": "two.csv"}
    assert got["C"]["Offs"] is None and got["C"]["Ons"] == "5" and got["C"]["Note"] is None
    assert got["D"]["Note"] == "y"
    again = {r.Stop: r.asDict() for r in read_agency_csv(spark, [two, one]).collect()}
    assert again == got


@pytest.fixture()
def small_splits(spark):
    """Files are read in blocks of some hundred bytes."""
    names = ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")
    before = {n: spark.conf.get(n) for n in names}
    for n in names:
        spark.conf.set(n, "300")
    yield
    for n, v in before.items():
        spark.conf.set(n, v)


@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_quoted_line_breaks_in_a_file_that_many_tasks_read(spark, tmp_path, small_splits, end):
    rnd = random.Random(4)
    parts = ['"', "\n", "\r\n", ",", "a", "é", " ", "007", '""', "\n\n"]
    rows = [[str(k), *("".join(rnd.choices(parts, k=rnd.randint(0, 9))) for _ in range(3))] for k in range(400)]
    rows[7][1] = "long\n" * 500  # one record over many blocks
    with open(tmp_path / "a.csv", "w", newline="", encoding="utf-8") as file:
        file.write("﻿")
        writer = csv.writer(file, lineterminator=end)
        writer.writerows([["no", "first\nname", "b", "c"], *rows])
    plain = write(tmp_path / "b.csv", end.join(["b,no", *(f"x{k},{k}" for k in range(1000, 1300)), "", "b,no", ""]))
    table = read_agency_csv(spark, [str(tmp_path / "a.csv"), plain])
    assert table.columns == ["no", "first\nname", "b", "c", "src_file"]
    assert table.rdd.getNumPartitions() > 1
    got = {r[0]: list(r)[1:] for r in table.collect()}
    assert len(got) == 701
    for no, *cells in rows:
        assert got[no] == [*(c or None for c in cells), "a.csv"]
    assert got["1234"] == [None, "x1234", None, "b.csv"]
    assert got["no"] == [None, "b", None, "b.csv"]  # only the first line is the header


def test_columns_named_alike(spark, tmp_path):
    bad = write(tmp_path / "bad file+1.csv", "Stop ID,stop id,Ons\n1,2,3\n")
    good = write(tmp_path / "good.csv", "STOP-ID,,Ons\n0042,unnamed,3\n")
    with pytest.raises(ValueError, match="Stop ID, stop id"):
        read_agency_csv(spark, [bad, good])
    table, rejected = combine_csv(spark, [bad, good], str(tmp_path / "out"))
    assert [(path.rsplit("/", 1)[1], names) for path, names in rejected] == [("bad%20file+1.csv", ["Stop ID", "stop id"])]
    assert [r.asDict() for r in table.collect()] == [{"stop_id": "0042", "_c1": "unnamed", "ons": "3", "src_file": "good.csv"}]


def test_files_without_rows(spark, tmp_path):
    empty, header = write(tmp_path / "empty.csv", ""), write(tmp_path / "header.csv", '"a","b"')
    table = read_agency_csv(spark, [empty, header], name=snake_case_name)
    assert table.columns == ["a", "b", "src_file"] and table.count() == 0


def test_headers_are_found_without_sorting_all_records(spark, tmp_path):
    one = write(tmp_path / "one.csv", "Stop,Ons\nA,1\nB,2\n")
    two = write(tmp_path / "two.csv", "Ons,Stop,\n3,C,\n")
    headers = csv_headers(csv_records(spark, [one, two]))
    assert sorted(r.names for r in headers.collect()) == [["Ons", "Stop"], ["Stop", "Ons"]]
    assert "SortAggregate" not in headers._jdf.queryExecution().executedPlan().toString()
