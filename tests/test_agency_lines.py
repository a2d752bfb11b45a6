"""Raw lines of agency files as typed rows, against values worked out by hand."""

from __future__ import annotations

import datetime as dt

from stopcounts.operators import agency_lines

D = dt.date


def test_lines_take_the_shared_schema(spark):
    # Made-up layout: two columns feed the stop name, one feeds nothing.
    layout = [("ds", "f.csv", i, f) for i, f in enumerate(
        ["service_date", "stop_name", None, "stop_name", "boardings", "ridership"])]
    layout.append(layout[0])
    columns = spark.createDataFrame(layout, "dataset_name string, file_name string, column_position int, target_field string")
    # Made-up lines: both date forms, thousands commas, placeholders, short and over-long lines.
    lines = spark.createDataFrame([
        ("ds", "f.csv", 2, ["2025-03-01", " ", "x", " Elm St ", " 1,204.5 ", "-3"]),
        ("ds", "f.csv", 3, ["3/1/2025", "A", "x", "B", "12,34", "N/A", "more"]),
        ("ds", "f.csv", 4, ["2/30/2025", None]),
        ("ds", "f.csv", 4, ["2/30/2025", None]),
        ("ds", "other.csv", 2, ["2025-03-01"]),
        ("ds", "f.csv", 5, ["03/01/2025", "", "", "", ".5", "1,000,000"]),
    ], "dataset_name string, file_name string, line_no bigint, cells array<string>")
    rows = agency_lines.conform_schema(lines, agency_lines.file_layouts(columns)).collect()
    got = sorted((r.file_name, r.line_no, r.service_date, r.stop_name, r.boardings, r.ridership, r.bad_fields) for r in rows)
    assert got == [
        ("f.csv", 2, D(2025, 3, 1), "Elm St", 1204.5, -3.0, []),
        ("f.csv", 3, D(2025, 3, 1), "A", None, None, ["boardings", "ridership"]),
        ("f.csv", 4, None, None, None, None, ["service_date"]),
        ("f.csv", 4, None, None, None, None, ["service_date"]),
        ("f.csv", 5, D(2025, 3, 1), None, None, 1000000.0, ["boardings"]),
        ("other.csv", 2, None, None, None, None, []),
    ]


def test_date_columns_become_rows(spark):
    # Made-up lines: a header repeated in another form, an impossible date, missing last cells, no dates at all.
    headers = [" STOP id ", "ONS 03/01/2025", "ons  2025-03-01", "Offs 3/1/2025", "Riders 3/2/2025", "Ons 2/30/2025", "Notes"]
    lines = spark.createDataFrame([
        ("ds", "f", 2, headers, [" S1 ", " ", "4", "n/a", "1,000", "9", "x"]),
        ("ds", "f", 3, headers, ["", "1", "2"]),
        ("ds", "g", 2, ["Stop Name", "Notes"], ["Elm", "x"]),
    ], "dataset_name string, file_name string, line_no bigint, headers array<string>, cells array<string>")
    rows = agency_lines.to_long_format(lines, agency_lines.header_layouts(lines)).collect()
    got = sorted((r.line_no, r.service_date, r.stop_id, r.stop_name, r.boardings, r.alightings, r.ridership, r.bad_fields) for r in rows)
    assert got == [
        (2, D(2025, 3, 1), "S1", None, 4.0, None, None, ["alightings"]),
        (2, D(2025, 3, 2), "S1", None, None, None, 1000.0, []),
        (3, D(2025, 3, 1), None, None, 1.0, None, None, []),
        (3, D(2025, 3, 2), None, None, None, None, None, []),
    ]
