"""The release from raw lines: dates by measure, reasons, and the law that no line is lost."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from stopcounts import config
from stopcounts.plans import queries as q
from stopcounts.plans.raw_release import checked_lines, label_periods, named_period
from test_pipeline import holidays, registry

D = dt.date


def test_named_periods(spark):
    want = {" mar 2025 ": (D(2025, 3, 1), D(2025, 3, 31)), "Feb 2024": (D(2024, 2, 1), D(2024, 2, 29)), "FY24-25": (D(2024, 7, 1), D(2025, 6, 30)),
            "fy99-00": (D(2099, 7, 1), D(2100, 6, 30)), "FY24-26": None, "Signup 25B": None, "March 2025": None, "": None, None: None}
    rows = spark.createDataFrame([(k,) for k in want], "label string").select("label", named_period(F.col("label")).alias("p")).collect()
    assert {r.label: r.p and tuple(r.p) for r in rows} == want


def test_reasons_and_dates(spark):
    # Made-up lines of three datasets: daily counts, totals per period, and fare transactions, which have no measure here.
    schema = ("dataset_name string, line_no bigint, service_date date, period string, day_type string, stop_id string, stop_name string, "
              "stop_lat double, stop_lon double, boardings double, alightings double, ridership double")
    d = D(2025, 8, 4)
    lines = [
        ("day", 1, d, None, "SAT", " 7 ", None, 0.0, 0.0, 1.0, None, None), ("day", 2, None, "Mar 2025", None, "7", None, None, None, 1.0, None, None),
        ("day", 3, d, None, None, " ", "", None, None, 1.0, None, None), ("day", 4, d, None, None, "7", None, None, None, 1.0, -1.0, None),
        ("sum", 5, d, "signup 25b ", " saturday", None, "Main [9]", None, None, 1.0, None, None), ("sum", 6, d, "Signup 25A", "All", "7", None, None, None, 1.0, None, None),
        ("taps", 7, d, None, None, "7", None, None, None, 1.0, None, None), ("DAY", 8, d, None, None, "7", None, None, None, 1.0, None, None)]
    periods = [("sum", "Signup 25B", D(2025, 1, 1), D(2025, 2, 1))] * 2 + [("sum", "Signup 25B", D(2025, 3, 1), D(2025, 2, 1)), ("day", "Signup 25A", D(2025, 1, 1), D(2025, 2, 1)),
               ("sum", "Signup 25A", D(2025, 1, 1), D(2025, 2, 1)), ("sum", "Signup 25A", D(2025, 1, 1), D(2025, 3, 1))]
    periods = spark.createDataFrame(periods, "dataset_name string, period_label string, period_start date, period_end date")
    known = registry(spark, ["day"], measure="daily").union(registry(spark, ["sum"], measure="total")).union(registry(spark, ["taps"]))
    got = {r.line_no: r for r in checked_lines(spark.createDataFrame(lines, schema), known, periods, holidays(spark)).collect()}
    assert {k: r.reason for k, r in got.items()} == {1: None, 2: "no_date", 3: "no_stop", 4: "negative_value", 5: None, 6: "no_date", 7: "other_measure", 8: "unknown_dataset"}
    assert (got[1].day_type, got[1].stop_id, got[1].stop_lat) == ("weekday", "7", None)
    assert (got[5].day_type, got[5].stop_id, got[5].stop_name, got[5].start_date, got[5].end_date) == ("saturday", "9", "Main", D(2025, 1, 1), D(2025, 2, 1))
    assert label_periods(periods).count() == 2


def test_every_line_is_used_or_set_aside(spark, small_folder):
    release = q.release_from_raw_files(spark, small_folder)
    rejected = spark.read.parquet(config.output_path(spark, "raw_release", "rejected"))
    lines = spark.read.parquet(f"{small_folder}/agency_file_lines.parquet")
    assert 0 < rejected.count() < lines.count()
    assert rejected.join(lines, ["dataset_name", "file_name", "line_no"], "left_semi").count() == rejected.count()
    assert release.count() == release.select("record_id").distinct().count() > 0
    assert release.where("(stop_id IS NULL AND stop_name IS NULL) OR start_date > end_date").count() == 0
