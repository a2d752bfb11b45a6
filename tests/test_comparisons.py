"""Release comparison, regional and yearly reports, and matching by place."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from stopcounts import config
from stopcounts.operators import comparisons, enrich, quality
from stopcounts.plans import queries as q
from stopcounts.plans.publish import RELEASE_SCHEMA

D = dt.date


@pytest.fixture()
def release(spark):
    """Make a release from (dataset_id, stop_id, stop_name, day_type, boardings) and a position."""
    def make(*rows, end=D(2025, 1, 31), place=(None, None)):
        columns = [f.name for f in RELEASE_SCHEMA]
        given = [dict(zip(("dataset_id", "stop_id", "stop_name", "day_type", "avg_daily_boardings", "stop_lat", "stop_lon"), [*r, *place][:7]),
                      start_date=D(2025, 1, 1), end_date=end) for r in rows]
        return spark.createDataFrame([tuple(g.get(c) for c in columns) for g in given], RELEASE_SCHEMA)
    return make


def test_release_diff_by_hand(release):
    old = release(("d", "1", "A", "weekday", 5.0), ("d", "2", None, "weekday", 5.0), ("d", None, "Main St", "all", None), ("d", None, None, None, 1.0))
    new = release(("d", "1", "renamed", "weekday", 5.000000001), ("d", None, "main st", "all", 0.0), ("d", "3", None, "weekday", 1.0),
                  ("d", None, None, None, 1.0), end=D(2025, 2, 28))
    got = {r.stop_key: (r.change, r.old_avg_daily_boardings, r.new_avg_daily_boardings, r.old_end_date, r.new_end_date)
           for r in comparisons.release_diff(old, new).collect()}
    assert got == {
        "id:2": ("removed", 5.0, None, D(2025, 1, 31), None),
        "id:3": ("added", None, 1.0, None, D(2025, 2, 28)),
        "name:main st": ("changed", None, 0.0, D(2025, 1, 31), D(2025, 2, 28)),
    }
    assert comparisons.release_diff(new, new).count() == 0 and comparisons.release_diff(old.limit(0), old).count() == 4


def test_swapping_releases_swaps_the_result(spark, small_folder):
    there = q.stop_release_diff(spark, small_folder)
    root = config.output_path(spark, "{}release", "parquet")
    old, new = (spark.read.schema(RELEASE_SCHEMA).parquet(root.format(name)) for name in ("earlier_", ""))
    back = comparisons.release_diff(new, old)
    swapped = [c.replace("old_", "x").replace("new_", "old_").replace("x", "new_", 1) if c.startswith("old_") else c.replace("new_", "old_") for c in there.columns]
    names = {"added": "removed", "removed": "added", "changed": "changed"}
    got = {tuple(names.get(v, v) if c == "change" else v for c, v in r.asDict().items()) for r in back.select(*swapped).collect()}
    want = {tuple(r) for r in there.collect()}
    assert got == want and {"added", "changed"} <= {r[3] for r in want}


def test_grid_cells(release, spark):
    # A record each at the projection's centre line, outside the service area, and without a place.
    rows = [(38.0, -120.0), (38.0001, -120.0), (38.0, -120.001), (0.0, 0.0), (None, None)]
    table = release(("d", "1", None, "all", 2.0), place=rows[0])
    for k, place in enumerate(rows[1:]):
        table = table.union(release((f"d{k}", "1", None, "all", None if k == 2 else 3.0), place=place))
    cells = comparisons.activity_by_grid_cell(table).collect()
    got = {r.cell_x: (r.stops, r.datasets, r.total_avg_daily_boardings) for r in cells}
    assert got == {0: (2, 2, 5.0), -1: (1, 1, 3.0), None: (2, 2, 3.0)}
    assert len({r.cell_y for r in cells}) == 2  # one row of cells, and the one without a place


def test_grid_totals_equal_those_of_all_datasets(spark, small_folder):
    totals = q.agency_day_type_totals(spark, small_folder).groupBy("day_type").sum("stops", "total_avg_daily_boardings").collect()
    cells = q.activity_by_grid_cell(spark, small_folder).groupBy("day_type").sum("stops", "total_avg_daily_boardings").collect()
    want = {r[0]: (r[1], pytest.approx(r[2])) for r in totals}
    assert {r[0]: (r[1], r[2]) for r in cells} == want and want


def test_year_over_year_compares_stops_with_both_values(spark):
    rows = [("d", "a", D(2024, 3, 1), 4.0, None), ("d", "a", D(2025, 3, 1), 6.0, 1.0), ("d", "b", D(2024, 3, 1), 0.0, 2.0), ("d", "b", D(2025, 3, 1), 1.0, 3.0),
            ("d", "opened", D(2025, 3, 1), 9.0, 9.0), ("d", "closed", D(2024, 3, 1), 9.0, 9.0), ("e", "z", D(2024, 2, 1), 0.0, None), ("e", "z", D(2025, 2, 1), 5.0, None)]
    monthly = spark.createDataFrame([(d, s, "weekday", m, m, x, y, None) for d, s, m, x, y in rows],
                                    "dataset_id string, stop_key string, day_type string, start_date date, end_date date, "
                                    "avg_daily_boardings double, avg_daily_alightings double, avg_daily_ridership double")
    got = {(r.dataset_id, r.month, r.measure): tuple(r)[4:] for r in comparisons.year_over_year(monthly).collect()}
    assert got == {("d", D(2025, 3, 1), "boardings"): (2, 4.0, 7.0, 1.75), ("d", D(2025, 3, 1), "alightings"): (1, 2.0, 3.0, 1.5),
                   ("e", D(2025, 2, 1), "boardings"): (1, 0.0, 5.0, None)}


def test_coverage_calendar(spark):
    schema = "dataset_id string, service_date date"
    daily = spark.createDataFrame([("d", D(2025, 1, 30)), ("d", D(2025, 3, 2)), ("d", D(2025, 3, 2))], schema)
    taps = spark.createDataFrame([("d", D(2025, 1, 31)), ("d", D(2025, 1, 30)), ("e", D(2025, 5, 5))], schema)
    got = [tuple(r) for r in quality.coverage_calendar(daily, taps).orderBy("dataset_id", "month").collect()]
    assert got == [("d", D(2025, 1, 1), 2, 2, 1.0), ("d", D(2025, 2, 1), 28, 0, 0.0), ("d", D(2025, 3, 1), 2, 1, 0.5), ("e", D(2025, 5, 1), 1, 1, 1.0)]


def metres(a, b, c, d):
    a, b, c, d = map(math.radians, (a, b, c, d))
    h = math.sin((c - a) / 2) ** 2 + math.cos(a) * math.cos(c) * math.sin((d - b) / 2) ** 2
    return 2 * 6_371_008.8 * math.asin(min(1, math.sqrt(h)))


def test_match_by_place_finds_what_all_pairs_find(spark):
    rnd = random.Random(8)
    centres = [(38.0, -120.0), (0.0, 180.0), (89.9999, 10.0), (-33.0, -0.0001)]  # also where degrees wrap or shrink

    def place():
        lat, lon = rnd.choice(centres)
        return lat + rnd.uniform(-0.002, 0.00009), (lon + rnd.uniform(-0.003, 0.003) + 180) % 360 - 180

    feed = [("d", str(k), f"stop {k}", *place()) for k in range(60)]
    rows = [("d", f"id:x{k % 80}", *place()) for k in range(160)] + [("d", "id:nowhere", None, 1.0), ("e", "id:x1", 38.0, -120.0)]
    reasons = [("d", f"id:x{k}", "id_not_in_feed") for k in range(80)] + [("d", "id:nowhere", "id_not_in_feed"), ("e", "id:x1", "no_feed")]
    got = enrich.match_by_location(
        spark.createDataFrame(reasons, "dataset_id string, stop_key string, reason string"),
        spark.createDataFrame(rows * 2, "dataset_id string, stop_key string, stop_lat double, stop_lon double"),
        spark.createDataFrame(feed, "dataset_id string, stop_id string, stop_name string, stop_lat double, stop_lon double")).collect()
    assert len(got) == 81 and {r.candidates for r in got} >= {0, 1, 2}
    for r in got:
        near = {}
        for dataset, key, lat, lon in rows:
            for _, stop, _, a, b in feed if (dataset, key) == (r.dataset_id, r.stop_key) and lat is not None else ():
                if (m := metres(lat, lon, a, b)) <= 100:
                    near[stop] = min(m, near.get(stop, 999))
        assert r.candidates == len(near)
        assert (r.feed_stop_id, r.distance_m) == (next((k, pytest.approx(v, abs=1e-3)) for k, v in near.items()) if len(near) == 1 else (None, None))


def test_merged_sketches_estimate_distinct_stops(spark):
    """Stops seen in several months count once; the estimate is within 5 per cent."""
    rows = spark.range(60_000).selectExpr(
        "concat('d', id % 2) AS dataset_id", "CAST(id % 9000 AS string) AS stop_id", "'' AS stop_name", "date_add(DATE'2025-01-01', CAST(id % 300 AS int)) AS service_date")
    sketches = quality.stop_sketches(rows)
    assert sketches.count() == 20
    exact = {r[0]: r[1] for r in rows.groupBy("dataset_id").agg(F.count_distinct("stop_id")).collect()}
    got = {r.dataset_id: r.approx_stops for r in quality.distinct_stops_in(sketches, "dataset_id").collect()}
    assert got == {k: pytest.approx(v, rel=0.05) for k, v in exact.items()} and len(got) == 2
    assert quality.distinct_stops_in(sketches).first().approx_stops == pytest.approx(9000, rel=0.05)
