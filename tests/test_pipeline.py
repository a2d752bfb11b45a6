"""Standardisation, averaging and enrichment on small hand-built inputs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from stopcounts.functions.keys import dataset_id
from stopcounts.operators import aggregate as agg
from stopcounts.operators import enrich
from stopcounts.operators import standardize as std

D = dt.date
TS = dt.datetime

DAILY_SCHEMA = (
    "dataset_name string, src_file string, src_line bigint, loaded_at timestamp_ntz, service_date date, "
    "day_type string, route_id string, route_name string, direction string, trip_id string, stop_id string, "
    "stop_name string, stop_lat double, stop_lon double, point_role string, boardings double, "
    "alightings double, ridership double"
)


def registry(spark, names, **extra):
    cols = "dataset_name string, reporting_unit string, ridership_measure string, gtfs_dataset_name string, gtfs_snapshot_date date"
    rows = [(n, extra.get("unit"), extra.get("measure"), extra.get("feed"), extra.get("snapshot")) for n in names]
    return spark.createDataFrame(rows, cols).withColumn("dataset_id", dataset_id(F.col("dataset_name")))


def holidays(spark, dates=()):
    return spark.createDataFrame([(d,) for d in dates], "holiday_date date")


def daily_row(n, date, boardings, alightings, stop_id="S1", name="Main St", trip="t1", **kw):
    row = dict(dataset_name="ds", src_file="f.csv", src_line=n, loaded_at=TS(2025, 9, 1), service_date=date,
               day_type=None, route_id="R1", route_name=None, direction=None, trip_id=trip, stop_id=stop_id,
               stop_name=name, stop_lat=None, stop_lon=None, point_role=None, boardings=boardings,
               alightings=alightings, ridership=None)
    row.update(kw)
    return tuple(row[c.split()[0]] for c in DAILY_SCHEMA.split(", "))


def averages_by_type(df):
    return {r["day_type"]: (r["avg_daily_boardings"], r["avg_daily_alightings"], r["avg_daily_ridership"]) for r in df.collect()}


def august_rows(spark):
    return spark.createDataFrame([
        daily_row(1, D(2025, 8, 1), 10.0, 2.0),
        daily_row(2, D(2025, 8, 1), 5.0, 1.0, trip="t2"),
        daily_row(3, D(2025, 8, 2), 4.0, None),
        daily_row(4, D(2025, 8, 4), 9.0, 3.0),
    ], DAILY_SCHEMA)


def test_daily_average_sums_trips_before_averaging(spark):
    clean = std.clean_daily_counts(august_rows(spark), registry(spark, ["ds"]), holidays(spark))
    got = averages_by_type(agg.avg_from_daily(agg.sum_to_stop(clean)))
    assert got == {"weekday": (12.0, 3.0, None), "weekend": (4.0, None, None)}


def test_holiday_beats_weekday(spark):
    clean = std.clean_daily_counts(august_rows(spark), registry(spark, ["ds"]), holidays(spark, [D(2025, 8, 4)]))
    got = averages_by_type(agg.avg_from_daily(agg.sum_to_stop(clean)))
    assert got["weekday"][0] == 15.0 and got["holiday"][0] == 9.0


def test_sum_to_stop_keeps_totals(spark):
    clean = std.clean_daily_counts(august_rows(spark), registry(spark, ["ds"]), holidays(spark))
    days = agg.sum_to_stop(clean)
    assert days.agg(F.sum("boardings")).first()[0] == 28.0
    assert days.agg(F.sum("source_rows")).first()[0] == 4


def test_trips_are_summed_where_the_rows_of_a_file_and_date_lie(spark):
    day = dt.date(2025, 3, 3)
    rows = spark.createDataFrame(
        [("a", "f1", "A", day, "weekday", "7", "Main", 38.0, -121.0, route, None, None, on, None, None)
         for route, on in ((None, 2.0), ("11", 3.0), ("12", None))]
        + [("a", "f2", "A", day, "weekday", "7", "Main", None, None, None, None, None, None, 4.0, None)],
        "dataset_name string, src_file string, dataset_id string, service_date date, day_type string, stop_id string, stop_name string, "
        "stop_lat double, stop_lon double, route_id string, route_name string, direction string, boardings double, alightings double, ridership double",
    ).repartition("dataset_name", "src_file", "service_date")
    summed = agg.sum_trips(rows)
    got = summed.select("stop_lat", "boardings", "alightings", "ridership", "route_id", "direction").orderBy("stop_lat").collect()
    assert [tuple(r) for r in got] == [(None, None, 4.0, None, None, None), (38.0, 5.0, None, None, True, None)]
    assert summed._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1


def test_validation_reasons_and_cleaning(spark):
    # Made-up delivery: one row per rejection rule, a redelivery and an exact repeat.
    rows = [
        daily_row(1, D(2025, 8, 4), 1.0, 1.0, dataset_name="DS"),
        daily_row(2, None, 1.0, 1.0),
        daily_row(3, D(2025, 8, 4), None, None, point_role=" T "),
        daily_row(4, D(2025, 8, 4), 1.0, 1.0, stop_id=" ", name=None),
        daily_row(5, D(2025, 8, 4), -1.0, 1.0),
        daily_row(6, D(2025, 8, 4), 2.0, 1.0, stop_id=None, name="  Elm St [ 0042 ] ", stop_lat=0.0, stop_lon=0.0),
        daily_row(6, D(2025, 8, 4), 2.0, 1.0, stop_id=None, name="  Elm St [ 0042 ] ", stop_lat=0.0, stop_lon=0.0),
        daily_row(7, D(2025, 8, 4), 3.0, 1.0, src_file="g.csv", loaded_at=TS(2025, 1, 1)),
        daily_row(8, D(2025, 8, 5), 4.0, 1.0, src_file="g.csv", loaded_at=TS(2025, 2, 1)),
    ]
    df = spark.createDataFrame(rows, DAILY_SCHEMA)
    clean, rejected = std.split_daily_counts(df, registry(spark, ["ds"]), holidays(spark))
    reasons = {r["src_line"]: r["reason"] for r in rejected.collect()}
    assert reasons == {1: "unknown_dataset", 2: "no_date", 3: "time_point", 4: "no_stop", 5: "negative_count"}
    kept = {r["src_line"]: r for r in clean.collect()}
    assert sorted(kept) == [6, 8]
    assert (kept[6]["stop_id"], kept[6]["stop_name"], kept[6]["stop_lat"], kept[6]["stop_lon"]) == ("0042", "Elm St", None, None)
    assert clean.count() == 2


def test_stop_days_equal_summed_clean_rows(spark):
    # Made-up delivery: rejected rows, repeats, a redelivery, and lines that differ in one unused field only.
    rows = [
        daily_row(1, D(2025, 8, 4), 1.0, 1.0), daily_row(1, D(2025, 8, 4), 1.0, 1.0), daily_row(1, D(2025, 8, 4), 1.0, 1.0, trip="t2"),
        daily_row(1, D(2025, 8, 4), 1.0, 1.0, trip=None), daily_row(1, D(2025, 8, 4), 1.0, 1.0, trip=None, point_role="t1"),
        daily_row(2, None, 1.0, 1.0), daily_row(3, D(2025, 8, 4), 8.0, None, point_role=" T "), daily_row(4, D(2025, 8, 4), 1.0, 1.0, stop_id=" ", name=None),
        daily_row(5, D(2025, 8, 4), -1.0, 1.0), daily_row(6, D(2025, 8, 9), 2.0, None, stop_id=None, name=" Élm St [ 0042 ] ", route_id=None, direction="N"),
        daily_row(7, D(2025, 8, 4), 3.0, 1.0, src_file="g.csv", loaded_at=TS(2025, 1, 1)), daily_row(8, D(2025, 8, 5), 4.0, 1.0, src_file="g.csv", loaded_at=TS(2025, 2, 1)),
        daily_row(9, D(2025, 8, 4), 1.0, 1.0, dataset_name="unknown"),
    ]
    given = (spark.createDataFrame(rows, DAILY_SCHEMA), registry(spark, ["ds"]), holidays(spark, [D(2025, 8, 5)]))
    days = std.clean_stop_days(*given)
    want = agg.sum_trips(std.clean_daily_counts(*given))
    assert sorted(map(str, days.select(want.columns).collect())) == sorted(map(str, want.collect()))
    assert {(r.stop_id, r.day_type): r.boardings for r in days.collect()} == {("S1", "weekday"): 4.0, ("0042", "weekend"): 2.0, ("S1", "holiday"): 4.0}


def test_total_divided_by_days_of_type(spark):
    periods = spark.createDataFrame([
        ("X", D(2024, 7, 1), D(2025, 6, 30), "all", "S1", 730.0),
        ("X", D(2023, 7, 1), D(2024, 6, 30), "all", "S1", 1098.0),
        ("X", D(2024, 7, 1), D(2025, 6, 30), "weekday", "S1", 1044.0),
        ("X", D(2025, 1, 5), D(2025, 1, 1), "all", "S2", 10.0),
    ], "dataset_id string, start_date date, end_date date, day_type string, stop_id string, boardings double").select(
        "*", F.lit(None).cast("string").alias("stop_name"), F.lit(None).cast("double").alias("alightings"),
        F.lit(None).cast("double").alias("ridership"), F.lit("total").alias("measure"),
    )
    got = {(r["start_date"], r["day_type"], r["stop_key"]): r["avg_daily_boardings"] for r in agg.avg_from_total(periods).collect()}
    assert got[(D(2024, 7, 1), "all", "id:S1")] == 2.0
    assert got[(D(2023, 7, 1), "all", "id:S1")] == 3.0
    assert got[(D(2024, 7, 1), "weekday", "id:S1")] == 4.0
    assert got[(D(2025, 1, 5), "all", "id:S2")] is None


def _avg_rows(spark, rows):
    return spark.createDataFrame(
        rows, "dataset_id string, stop_id string, start_date date, end_date date, day_type string, route_id string, boardings double"
    ).select("*", F.lit(None).cast("string").alias("stop_name"), F.lit(None).cast("double").alias("alightings"),
             F.lit(None).cast("double").alias("ridership"))


def test_reported_averages_sum_routes_and_weight_weekend(spark):
    periods = _avg_rows(spark, [
        ("X", "S1", D(2025, 8, 1), D(2025, 8, 31), "weekday", "R1", 2.5),
        ("X", "S1", D(2025, 8, 1), D(2025, 8, 31), "weekday", "R2", 4.0),
        ("X", "S1", D(2025, 8, 1), D(2025, 8, 31), "saturday", "R1", 30.0),
        ("X", "S1", D(2025, 8, 1), D(2025, 8, 31), "sunday", "R1", 10.0),
        ("X", "S2", D(2025, 8, 1), D(2025, 8, 31), "sunday", "R1", 7.0),
    ]).withColumn("measure", F.lit("avg_daily"))
    wide = periods.limit(0).drop("measure", "route_id")
    got = {(r["stop_key"], r["day_type"]): r["avg_daily_boardings"] for r in agg.reported_avg(periods, wide).collect()}
    assert got == {("id:S1", "weekday"): 6.5, ("id:S1", "weekend"): 20.0, ("id:S2", "weekend"): 7.0}


def test_time_bands_add_up(spark):
    periods = _avg_rows(spark, [
        ("X", "S1", D(2025, 3, 1), D(2025, 5, 31), "weekday", None, 3.0),
        ("X", "S1", D(2025, 3, 1), D(2025, 5, 31), "weekday", None, 5.5),
        ("X", "S1", D(2025, 3, 1), D(2025, 5, 31), "weekday", None, 1.5),
    ]).withColumn("measure", F.lit("avg_time_of_day"))
    assert agg.sum_time_bands(periods).first()["avg_daily_boardings"] == 10.0


def test_keep_latest_period_is_per_dataset(spark):
    df = spark.createDataFrame([
        ("X", "id:A", "weekday", D(2024, 7, 1), D(2025, 6, 30), 1.0),
        ("X", "id:A", "weekday", D(2025, 7, 1), D(2026, 6, 30), 2.0),
        ("X", "id:B", "weekday", D(2024, 7, 1), D(2025, 6, 30), 3.0),
    ], "dataset_id string, stop_key string, day_type string, start_date date, end_date date, avg_daily_boardings double")
    got = [(r["stop_key"], r["avg_daily_boardings"]) for r in agg.keep_latest_period(df).collect()]
    assert got == [("id:A", 2.0)]


def _feed(spark):
    ds = "X"
    return spark.createDataFrame([
        (ds, "1", "Elm", 34.0, -118.0), (ds, "2", "Oak", 35.0, -119.0), (ds, "3", "Oak", 36.0, -120.0),
    ], "dataset_id string, stop_id string, stop_name string, stop_lat double, stop_lon double")


def _stops(spark, rows):
    return spark.createDataFrame(rows, "dataset_id string, stop_id string, stop_name string, stop_lat double, stop_lon double")


def test_enrichment_cases(spark):
    rows = _stops(spark, [
        ("X", "1", None, None, None),
        ("X", None, "ELM", None, None),
        ("X", None, "Oak", None, None),
        ("X", "2", "Oak Ave", 35.1, -119.1),
        ("X", "2", "Oak Ave", 35.2, -119.2),
        ("X", "9", None, None, None),
        ("X", "4", "Pine", 33.0, -117.0),
    ])
    by_id = {r["stop_id"]: r for r in enrich.enrich_by_stop_id(rows, _feed(spark)).collect()}
    assert (by_id["1"]["stop_name"], by_id["1"]["stop_lat"], by_id["1"]["name_from_feed"], by_id["1"]["coords_from_feed"]) == ("Elm", 34.0, True, True)
    assert (by_id["2"]["stop_lat"], by_id["2"]["stop_lon"], by_id["2"]["coords_from_feed"]) == (35.0, -119.0, True)
    assert (by_id["9"]["stop_name"], by_id["9"]["stop_lat"]) == (None, None)
    assert (by_id["4"]["stop_name"], by_id["4"]["stop_lat"], by_id["4"]["coords_from_feed"]) == ("Pine", 33.0, False)
    by_name = {r["name_key"]: r for r in enrich.enrich_by_stop_name(rows, _feed(spark)).collect()}
    assert (by_name["elm"]["stop_id"], by_name["elm"]["stop_name"], by_name["elm"]["stop_lat"]) == ("1", "ELM", 34.0)
    assert (by_name["oak"]["matched"], by_name["oak"]["stop_id"]) == (False, None)
    reasons = {r["stop_key"]: r["reason"] for r in enrich.unmatched_stops(enrich.stop_rows(rows), _feed(spark)).collect()}
    assert reasons == {"name:oak": "ambiguous_name", "id:9": "id_not_in_feed", "id:4": "id_not_in_feed"}


def test_stops_are_compared_once_and_not_for_every_count(spark):
    rows = _stops(spark, [("X", "1", "Elm St", 34.5, -118.5), ("X", None, "Nowhere", None, None)] * 20)
    assert sorted(r["stop_key"] for r in enrich.stop_rows(rows, rows.limit(0)).collect()) == ["id:1", "name:nowhere"]


def test_resolve_merges_name_key_into_id_and_keeps_totals(spark):
    rows = _stops(spark, [("X", "1", "Elm St", 34.5, -118.5), ("X", None, "elm", 34.5, -118.5), ("X", None, "Nowhere", None, None)])
    resolved = {r["final_key"]: r for r in enrich.resolve_stops(enrich.stop_rows(rows), _feed(spark)).collect()}
    assert resolved["id:1"]["merged_keys"] == ["id:1", "name:elm"]
    assert (resolved["id:1"]["stop_name"], resolved["id:1"]["stop_lat"], resolved["id:1"]["coords_from_feed"]) == ("Elm St", 34.5, False)
    assert resolved["name:nowhere"]["stop_id"] is None
