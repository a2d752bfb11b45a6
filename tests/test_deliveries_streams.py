"""Delivery upserts and the two streaming jobs, against the batch results."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from stopcounts.functions.keys import dataset_id
from stopcounts.operators import aggregate as agg
from stopcounts.operators import deliveries
from stopcounts.operators import standardize as std
from stopcounts.streaming import taps as tap_stream
from test_pipeline import DAILY_SCHEMA, daily_row, holidays, registry

TS = dt.datetime
D = dt.date


def _deliveries(spark):
    # Made-up file deliveries: a file delivered twice (the second drops a row), a repeat row, another file.
    return spark.createDataFrame([
        daily_row(1, D(2025, 8, 4), 1.0, 1.0, loaded_at=TS(2025, 9, 1)),
        daily_row(2, D(2025, 8, 5), 2.0, 1.0, loaded_at=TS(2025, 9, 1)),
        daily_row(1, D(2025, 8, 4), 5.0, 1.0, loaded_at=TS(2025, 10, 1)),
        daily_row(1, D(2025, 8, 4), 5.0, 1.0, loaded_at=TS(2025, 10, 1)),
        daily_row(9, D(2025, 8, 6), 3.0, 1.0, src_file="g.csv", loaded_at=TS(2025, 9, 15)),
    ], DAILY_SCHEMA)


def _stored(spark, path, columns):
    return sorted(tuple(r) for r in spark.read.parquet(path).select(*columns).collect())


def test_upserts_depend_only_on_loaded_at(spark, tmp_dir):
    rows = _deliveries(spark)
    expected = sorted(tuple(r) for r in deliveries.current_rows(rows).collect())
    assert [r[2] for r in expected] == [1, 9]
    newest_first = os.path.join(tmp_dir, "a")
    exists = False
    for cutoff in (TS(2025, 10, 1), TS(2025, 9, 1)):
        deliveries.merge_deliveries(spark, newest_first, rows.where(F.col("loaded_at") >= cutoff), exists)
        exists = True
    assert _stored(spark, newest_first, rows.columns) == expected
    assert deliveries.merge_deliveries(spark, newest_first, rows, True) == 0
    assert _stored(spark, newest_first, rows.columns) == expected


def test_each_delivered_file_is_stored_once_and_not_by_every_task(spark, tmp_dir):
    # Made-up deliveries of three files with forty lines each.
    landed, target = os.path.join(tmp_dir, "landed"), os.path.join(tmp_dir, "few_files")
    spark.createDataFrame([
        daily_row(line, D(2025, 8, 4), 1.0, 1.0, src_file=name, loaded_at=TS(2025, 9, 1)) for name in ("a", "b", "c") for line in range(40)
    ], DAILY_SCHEMA).write.parquet(landed)
    rows = spark.read.parquet(landed)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        assert deliveries.merge_deliveries(spark, target, rows, False) == 3
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    stored = spark.read.parquet(target)
    assert stored.count() == 120
    assert len(stored.inputFiles()) == 3


def test_late_deliveries_flag_superseded(spark):
    # Made-up deliveries of one file: 31, 50 and 76 days after the end of August.
    rows = spark.createDataFrame([
        daily_row(1, D(2025, 8, 4), 1.0, 1.0, loaded_at=TS(2025, 10, 1, 6)),
        daily_row(1, D(2025, 8, 4), 1.0, 1.0, loaded_at=TS(2025, 10, 20, 6)),
        daily_row(1, D(2025, 8, 4), 1.0, 1.0, loaded_at=TS(2025, 11, 15, 6)),
        daily_row(2, None, 1.0, 1.0, src_file="g.csv", loaded_at=TS(2026, 1, 1)),
    ], DAILY_SCHEMA)
    late = {r["loaded_at"]: (r["last_service_date"], r["days_late"], r["superseded"]) for r in deliveries.late_deliveries(rows).collect()}
    assert late == {
        TS(2025, 10, 20, 6): (D(2025, 8, 4), 50, True),
        TS(2025, 11, 15, 6): (D(2025, 8, 4), 76, False),
    }


def _land(df, folder, n):
    df.coalesce(1).write.mode("append").parquet(os.path.join(folder, f"arrival={n:03d}"))


TAP_SCHEMA = tap_stream.FARE_TAP_SCHEMA


def test_tap_stream_counts_each_tap_once(spark, tmp_dir):
    # Made-up taps: one retransmitted a day later, one without a stop, one in an unknown dataset.
    taps = spark.createDataFrame([
        (1, "ds", TS(2025, 8, 4, 8), TS(2025, 8, 4, 8, 1), "S1", "R", "0", None, None, "adult", "d1"),
        (2, "ds", TS(2025, 8, 4, 9), TS(2025, 8, 4, 9, 1), "S1", "R", "0", None, None, "adult", "d1"),
        (2, "ds", TS(2025, 8, 4, 9), TS(2025, 8, 5, 9, 1), "S1", "R", "0", None, None, "adult", "d1"),
        (3, "ds", TS(2025, 8, 9, 9), TS(2025, 8, 9, 9, 1), " ", "R", "0", None, None, "adult", "d1"),
        (4, "other", TS(2025, 8, 9, 9), TS(2025, 8, 9, 9, 1), "S1", "R", "0", None, None, "adult", "d1"),
        (5, "ds", TS(2025, 8, 9, 9), TS(2025, 8, 12, 9, 1), "S2", "R", "0", None, None, "adult", "d1"),
    ], TAP_SCHEMA)
    reg, hol = registry(spark, ["ds"]), holidays(spark)
    landing, table, ck = (os.path.join(tmp_dir, x) for x in ("landing", "daily", "ck"))
    _land(taps.where(F.col("received_at") < TS(2025, 8, 5)), landing, 1)
    tap_stream.start_tap_counts(spark, landing, table, ck, reg).awaitTermination()
    _land(taps.where(F.col("received_at") >= TS(2025, 8, 5)), landing, 2)
    tap_stream.start_tap_counts(spark, landing, table, ck, reg).awaitTermination()
    got = sorted(tuple(r) for r in tap_stream.read_daily_table(spark, table, hol).collect())
    want = sorted(tuple(r) for r in agg.count_transactions(std.ingest_fare_taps(taps, reg), hol).collect())
    assert got == want
    ds = spark.range(1).select(dataset_id(F.lit("ds"))).first()[0]
    assert got == [(ds, "id:S1", D(2025, 8, 4), "weekday", 2.0), (ds, "id:S2", D(2025, 8, 9), "weekend", 1.0)]


def test_delivery_in_several_parts_keeps_all_rows(spark, small_folder, tmp_dir):
    """Each part adds its lines, whatever the order, and a replay changes nothing."""
    rows = spark.read.parquet(f"{small_folder}/stop_day_counts.parquet")
    parts = [rows.where(F.col("src_line") % 3 == k) for k in range(3)]
    target = f"{tmp_dir}/deliveries"
    for k, part in enumerate(parts):
        deliveries.merge_deliveries(spark, target, part, exists=k > 0)
    want = deliveries.current_rows(rows)
    assert spark.read.parquet(target).count() == want.count()
    assert deliveries.merge_deliveries(spark, target, parts[1], exists=True) == 0


def test_tap_stream_keeps_the_earliest_receipt(spark, tmp_dir):
    """Copies of a tap may disagree; the earliest one counts, also when it lands last."""
    # Made-up taps: copies of one tap with other stops and days, within a batch and across batches.
    def tap(number, day, received, stop):
        return (number, "ds", TS(2025, 8, day, 8), TS(2025, 8, received, 8), stop, "R", "0", None, None, "adult", "d1")

    batches = [[tap(1, 5, 9, "S2"), tap(1, 4, 8, "S1"), tap(2, 5, 9, "S2")], [tap(1, 6, 7, "S3"), tap(2, 7, 10, "S4")],
               [tap(2, 5, 6, None), tap(3, 5, 6, "S2")]]
    reg, hol = registry(spark, ["ds"]), holidays(spark)
    landing, table, ck = (os.path.join(tmp_dir, x) for x in ("landing", "daily", "ck"))
    for n, rows in enumerate(batches):
        _land(spark.createDataFrame(rows, TAP_SCHEMA), landing, n)
        tap_stream.start_tap_counts(spark, landing, table, ck, reg).awaitTermination()
    got = sorted(tuple(r) for r in tap_stream.read_daily_table(spark, table, hol).collect())
    everything = spark.createDataFrame([row for rows in batches for row in rows], TAP_SCHEMA)
    assert got == sorted(tuple(r) for r in agg.count_transactions(std.ingest_fare_taps(everything, reg), hol).collect())
    assert [(r[1], r[2].day) for r in got] == [("id:S2", 5), ("id:S3", 6)]
