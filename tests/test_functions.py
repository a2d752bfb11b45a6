"""Column expressions: keys, text, calendar and geometry, against hand-computed values."""

from __future__ import annotations

import datetime as dt
import math

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stopcounts.functions import calendar as cal
from stopcounts.functions import geo, keys, text


def one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr(F.col("v")).alias("out")).first()["out"]


def test_dataset_id_examples(spark):
    df = spark.createDataFrame(
        [("alvarin_bus_ridership",), ("sample_line_ridership",), ("bart_ridership",), ("caltrain_ridership",)], "n string"
    )
    got = [r[0] for r in df.select(keys.dataset_id(F.col("n"))).collect()]
    assert got == ["C91F7EB981F74519", "FCC849F9E5AAA270", "011CF30F49575609", "D3642CDF7FD75B27"]


def test_record_id_hashes_json_array_with_nulls(spark):
    df = spark.createDataFrame([("a", None, "b")], "x string, y string, z string")
    assert df.select(keys.record_id(F.col("x"), F.col("y"), F.col("z"))).first()[0] == "4784B01676BA5E71"
    assert df.select(keys.json_array(F.col("x"), F.col("y"), F.col("z"))).first()[0] == '["a",null,"b"]'


def test_snake_case_examples(spark):
    cases = {
        "Stop Name": "stop_name",
        "Avg. Boardings (Weekday)": "avg__boardings__weekday_",
        "On/Off & Thru-Load": "on_off___thru_load",
        "Rider's \"ID\"": "riders_id",
        "\"2025\" Total": "_2025_total",
        "2024 Notes": "_2024_notes",
        "Route, Año": "route,_año",
        "Stop ID ": "stop_id_",
        "A  B": "a__b",
    }
    df = spark.createDataFrame([(k,) for k in cases], "h string")
    got = {r["h"]: r["s"] for r in df.select("h", text.snake_case(F.col("h")).alias("s")).collect()}
    assert got == cases
    assert {k: text.snake_case_name(k) for k in cases} == cases


def test_nfc_composes_and_keeps_nulls(spark):
    decomposed = "Cañada"
    assert one(spark, text.nfc, decomposed) == "Cañada"
    assert one(spark, text.nfc, None) is None
    assert one(spark, text.clean_text, "  Álamo  ") == "Álamo"
    assert one(spark, text.clean_text, "   ") is None


def test_name_key_ignores_case_and_spacing(spark):
    assert one(spark, text.name_key, "  Main   St &\t1st ") == "main st & 1st"


def test_bracket_id_rule(spark):
    assert one(spark, text.bracket_id, "Elm St & 3rd Ave [004512]") == "004512"
    assert one(spark, text.bracket_base, "Elm St & 3rd Ave [004512]") == "Elm St & 3rd Ave"
    assert one(spark, text.bracket_id, "Elm [ 7 ] ") == "7"
    assert one(spark, text.bracket_id, "Elm [ ]") is None
    assert one(spark, text.bracket_id, "Elm [a [b]]") is None
    assert one(spark, text.bracket_base, "Plain name ") == "Plain name"


def test_fiscal_year_bounds(spark):
    df = spark.createDataFrame([(dt.date(2024, 6, 30),), (dt.date(2024, 7, 1),), (dt.date(2024, 2, 29),)], "d date")
    rows = df.select(cal.fiscal_year_start(F.col("d")), cal.fiscal_year_end(F.col("d")), cal.fiscal_year(F.col("d"))).collect()
    assert [tuple(r) for r in rows] == [
        (dt.date(2023, 7, 1), dt.date(2024, 6, 30), 2024),
        (dt.date(2024, 7, 1), dt.date(2025, 6, 30), 2025),
        (dt.date(2023, 7, 1), dt.date(2024, 6, 30), 2024),
    ]


def test_day_counts_examples(spark):
    df = spark.createDataFrame(
        [(dt.date(2024, 7, 1), dt.date(2025, 6, 30)), (dt.date(2023, 7, 1), dt.date(2024, 6, 30)),
         (dt.date(2025, 1, 5), dt.date(2025, 1, 1)), (dt.date(2025, 8, 1), dt.date(2025, 8, 1))],
        "s date, e date",
    )
    s, e = F.col("s"), F.col("e")
    rows = df.select(cal.all_days(s, e), cal.mondays_to_fridays(s, e), cal.saturdays(s, e), cal.sundays(s, e)).collect()
    assert tuple(rows[0]) == (365, 261, 52, 52)
    assert rows[1][0] == 366
    assert tuple(rows[2]) == (None, None, None, None)
    assert tuple(rows[3]) == (1, 1, 0, 0)


@settings(max_examples=25, deadline=None)
@given(st.dates(dt.date(2020, 1, 1), dt.date(2030, 1, 1)), st.integers(0, 800))
def test_weekday_counts_match_brute_force(spark, start, length):
    end = start + dt.timedelta(days=length)
    days = [start + dt.timedelta(days=i) for i in range(length + 1)]
    want = (len(days), sum(d.weekday() < 5 for d in days), sum(d.weekday() == 5 for d in days), sum(d.weekday() == 6 for d in days))
    df = spark.createDataFrame([(start, end)], "s date, e date")
    s, e = F.col("s"), F.col("e")
    got = df.select(cal.all_days(s, e), cal.mondays_to_fridays(s, e), cal.saturdays(s, e), cal.sundays(s, e)).first()
    assert tuple(got) == want


def test_period_day_type_labels(spark):
    labels = ["Weekday", " WKDY", "sat", "Saturday ", "SUN", "Weekend", "all", None]
    df = spark.createDataFrame([(x,) for x in labels], "l string")
    got = [r[0] for r in df.select(cal.period_day_type(F.col("l"))).collect()]
    assert got == ["weekday", "weekday", "saturday", "saturday", "sunday", "weekend", "all", "all"]


def test_wkt_points(spark):
    cases = {
        "POINT(-122.1 37.5)": (-122.1, 37.5),
        "POINT (1e1 2)": (10.0, 2.0),
        " point ( +3.5  -.25 ) ": (3.5, -0.25),
        "POINT EMPTY": None,
        "POINT(1, 2)": None,
        "POINT(1 2 3)": None,
        "POINT(a b)": None,
        None: None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "w string")
    got = {r["w"]: (None if r["g"] is None else (r["g"]["x"], r["g"]["y"])) for r in df.select("w", geo.point_from_wkt(F.col("w")).alias("g")).collect()}
    assert got == cases


def test_lines_need_two_parsable_points(spark):
    rows = [
        (["POINT(0 0)", "POINT(1 1)", "POINT(0 0)"],),
        (["POINT(0 0)"],),
        ([],),
        (None,),
        (["POINT(0 0)", "bad"],),
    ]
    df = spark.createDataFrame(rows, "a array<string>")
    got = [r[0] for r in df.select(geo.line_from_wkt(F.col("a"))).collect()]
    assert [(p["x"], p["y"]) for p in got[0]] == [(0.0, 0.0), (1.0, 1.0), (0.0, 0.0)]
    assert got[1:] == [None, None, None, None]


def test_albers_regression_value(spark):
    df = spark.createDataFrame([(-122.4194, 37.7749)], "lon double, lat double")
    p = geo.reproject(geo.point(F.col("lon"), F.col("lat")), geo.CA_ALBERS_METRES)
    ft = geo.reproject(geo.point(F.col("lon"), F.col("lat")), geo.CA_ALBERS_FEET)
    r = df.select(p.alias("m"), ft.alias("f")).first()
    assert abs(r["m"]["x"] - (-212792.01)) < 0.01 and abs(r["m"]["y"] - (-24127.71)) < 0.01
    assert abs(r["f"]["x"] * geo.US_SURVEY_FOOT_M - r["m"]["x"]) < 1e-6


def test_albers_matches_published_worked_example(spark):
    # Clarke 1866 ellipsoid, parallels 29.5 and 45.5, origin 23 N 96 W; point 35 N 75 W.
    a, e2 = 6378206.4, 0.00676866
    inv_f = 1 / (1 - math.sqrt(1 - e2))
    df = spark.createDataFrame([(-75.0, 35.0)], "lon double, lat double")
    x, y = geo.albers(F.col("lon"), F.col("lat"), a=a, inv_f=inv_f, parallels=(29.5, 45.5), origin_lat=23.0,
                      central_meridian=-96.0, false_easting=0.0, false_northing=0.0)
    r = df.select(x.alias("x"), y.alias("y")).first()
    assert abs(r["x"] - 1885472.7) < 0.5 and abs(r["y"] - 1535925.0) < 0.5


def test_unknown_crs_is_an_error(spark):
    import pytest

    with pytest.raises(ValueError):
        geo.reproject(F.col("g"), "EPSG:2227")


def test_wkb_point_bytes(spark):
    df = spark.createDataFrame([(-122.0, 37.5), (None, 1.0)], "x double, y double")
    got = [r[0] for r in df.select(geo.wkb_point(F.col("x"), F.col("y"))).collect()]
    assert bytes(got[0]).hex().upper() == "01010000000000000000805EC00000000000C04240"
    assert got[1] is None


def test_haversine_one_degree_of_latitude(spark):
    df = spark.createDataFrame([(0.0, 0.0, 1.0, 0.0)], "a double, b double, c double, d double")
    d = df.select(geo.haversine_m(F.col("a"), F.col("b"), F.col("c"), F.col("d"))).first()[0]
    assert abs(d - math.pi * 6371008.8 / 180) < 1e-6
