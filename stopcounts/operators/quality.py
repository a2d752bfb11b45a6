"""Data-quality and reporting views over the standardised tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stopcounts.functions import calendar as cal
from stopcounts.functions.geo import haversine_m
from stopcounts.operators.aggregate import dataset_date_range, per_dataset, with_stop_key

OUTLIER_FACTOR = 10.0
MOVED_M = 10.0
SKETCH_BITS = 12  # 4096 registers: a standard error of 1.6 per cent


def stop_reporting_completeness(stop_days: DataFrame) -> DataFrame:
    """Per stop: days with a record, days in the dataset's range, and their share."""
    bounds = per_dataset(dataset_date_range(stop_days)).select(
        "dataset_id", cal.all_days(F.col("start_date"), F.col("end_date")).alias("days_in_range")
    )
    per_stop = stop_days.groupBy("dataset_id", "stop_key").agg(F.count_distinct("service_date").alias("days_reported"))
    return per_stop.join(bounds, "dataset_id").select(
        "dataset_id", "stop_key", "days_reported", "days_in_range",
        (F.col("days_reported") / F.col("days_in_range")).alias("share"),
    )


def count_outlier_days(stop_days: DataFrame, factor: float = OUTLIER_FACTOR) -> DataFrame:
    """Stop days whose boardings exceed ``factor`` times the stop's median for the day type.

    Medians are exact.  Each group is one stop's days of one type, so its size
    is bounded by the calendar, not by the number of source rows.
    """
    days = stop_days.where(F.col("boardings").isNotNull())
    medians = days.groupBy("dataset_id", "stop_key", "day_type").agg(
        F.percentile(F.col("boardings"), 0.5).alias("median_boardings")
    )
    return (
        days.join(medians, ["dataset_id", "stop_key", "day_type"])
        .where((F.col("median_boardings") > 0) & (F.col("boardings") > F.lit(factor) * F.col("median_boardings")))
        .select("dataset_id", "stop_key", "service_date", "day_type", "boardings", "median_boardings")
    )


def missing_service_days(clean_daily: DataFrame, holidays: DataFrame) -> DataFrame:
    """Dates inside each dataset's collected range with no clean record at all."""
    seen = clean_daily.select("dataset_id", "service_date").distinct()
    bounds = dataset_date_range(seen)
    calendar = bounds.select(
        "dataset_id", F.explode(F.sequence("start_date", "end_date", F.expr("interval 1 day"))).alias("service_date")
    )
    missing = calendar.join(seen, ["dataset_id", "service_date"], "left_anti")
    return cal.with_day_type(missing, "service_date", holidays).select("dataset_id", "service_date", "day_type")


def coverage_calendar(*dated: DataFrame) -> DataFrame:
    """Per dataset and month: days inside its collected range, days with a record, and their share.

    ``dated`` are tables with ``dataset_id`` and ``service_date``; a day counts once however
    many of them have it.  Months without any record appear if the range spans them.
    """
    days = reduce(DataFrame.union, [df.select("dataset_id", "service_date").distinct() for df in dated]).distinct()
    per_month = days.groupBy("dataset_id", cal.month_start(F.col("service_date")).alias("month")).agg(F.count("*").cast("int").alias("found"))
    months = dataset_date_range(days).select("*", F.explode(F.sequence(cal.month_start(F.col("start_date")), "end_date", F.expr("interval 1 month"))).alias("month"))
    in_range = (F.datediff(F.least("end_date", F.last_day("month")), F.greatest("start_date", "month")) + 1).cast("int")
    return months.join(per_month, ["dataset_id", "month"], "left").select(
        "dataset_id", "month", in_range.alias("days_in_range"), F.coalesce("found", F.lit(0)).alias("days_with_records"),
    ).withColumn("share", F.col("days_with_records") / F.col("days_in_range"))


def busiest_stops(averages: DataFrame, n: int = 10) -> DataFrame:
    """Each dataset's ``n`` stops with the highest average weekday boardings.

    Ties go to the smaller stop key.  The rank filter lets Spark keep only the
    top ``n`` per dataset in every task before the shuffle.
    """
    rows = averages.where((F.col("day_type") == "weekday") & F.col("avg_daily_boardings").isNotNull())
    w = Window.partitionBy("dataset_id").orderBy(F.col("avg_daily_boardings").desc(), F.col("stop_key").asc())
    return (
        rows.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= n)
        .select("dataset_id", F.col("rank").cast("int"), "stop_key", "avg_daily_boardings")
    )


def stop_sketches(clean_daily: DataFrame) -> DataFrame:
    """A sketch of the distinct stops per dataset and month, to be stored.

    Sketches of any months and datasets can be merged later, so that questions about
    long ranges never read the daily rows again.  New months only add rows.
    """
    return with_stop_key(clean_daily).groupBy("dataset_id", cal.month_start(F.col("service_date")).alias("month")).agg(
        F.hll_sketch_agg("stop_key", SKETCH_BITS).alias("stops"))


def distinct_stops_in(sketches: DataFrame, *keys) -> DataFrame:
    """Estimated number of distinct stops per value of ``keys`` (columns of ``sketches``), from sketches alone."""
    return sketches.groupBy(*keys).agg(F.hll_sketch_estimate(F.hll_union_agg("stops")).alias("approx_stops"))


def approx_distinct_stops(stop_days: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct stop keys per dataset."""
    return stop_days.groupBy("dataset_id").agg(F.approx_count_distinct("stop_key", rsd).alias("approx_stops"))


def approx_quantiles(averages: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of stop average boardings per dataset and day type.

    ``percentile_approx`` keeps a bounded summary per group and returns values
    that occur in the data; rank error is at most n / ``accuracy``.
    """
    rows = averages.where(F.col("avg_daily_boardings").isNotNull())
    q = F.percentile_approx("avg_daily_boardings", [0.5, 0.9], accuracy)
    return rows.groupBy("dataset_id", "day_type").agg(F.count(F.lit(1)).alias("n_stops"), q.alias("_q")).select(
        "dataset_id", "day_type", "n_stops", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")
    )


def feed_snapshot_changes(feed_stops: DataFrame, moved_m: float = MOVED_M) -> DataFrame:
    """Stops added, removed, renamed or moved between consecutive snapshots of each feed.

    Consecutive pairs come from the small table of distinct snapshot dates;
    the stops of each pair are then compared with one full outer join.
    """
    stops = feed_stops.where(F.col("location_type") == 0).select(
        "gtfs_dataset_name", "snapshot_date", "stop_id", "stop_name", "stop_lat", "stop_lon"
    )
    snaps = stops.select("gtfs_dataset_name", "snapshot_date").distinct()
    w = Window.partitionBy("gtfs_dataset_name").orderBy("snapshot_date")
    pairs = snaps.withColumn("to_date", F.lead("snapshot_date").over(w)).where(F.col("to_date").isNotNull()).withColumnRenamed(
        "snapshot_date", "from_date"
    )
    old = stops.withColumnRenamed("snapshot_date", "from_date").join(pairs, ["gtfs_dataset_name", "from_date"]).select(
        "gtfs_dataset_name", "from_date", "to_date", "stop_id",
        F.col("stop_name").alias("old_name"), F.col("stop_lat").alias("old_lat"), F.col("stop_lon").alias("old_lon"),
    )
    new = stops.withColumnRenamed("snapshot_date", "to_date").join(pairs, ["gtfs_dataset_name", "to_date"]).select(
        "gtfs_dataset_name", "from_date", "to_date", "stop_id",
        F.col("stop_name").alias("new_name"), F.col("stop_lat").alias("new_lat"), F.col("stop_lon").alias("new_lon"),
    )
    both = old.join(new, ["gtfs_dataset_name", "from_date", "to_date", "stop_id"], "full_outer")
    dist = haversine_m(F.col("old_lat"), F.col("old_lon"), F.col("new_lat"), F.col("new_lon"))
    present_old = F.col("old_name").isNotNull() | F.col("old_lat").isNotNull()
    present_new = F.col("new_name").isNotNull() | F.col("new_lat").isNotNull()
    changes = F.array(
        F.when(~present_old, F.lit("added")),
        F.when(~present_new, F.lit("removed")),
        F.when(present_old & present_new & (F.col("old_name") != F.col("new_name")), F.lit("renamed")),
        F.when(present_old & present_new & (dist > moved_m), F.lit("moved")),
    )
    return (
        both.select("gtfs_dataset_name", "from_date", "to_date", "stop_id", F.explode(changes).alias("change"))
        .where(F.col("change").isNotNull())
    )
