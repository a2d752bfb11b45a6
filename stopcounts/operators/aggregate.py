"""Reduce every input shape to an average daily value per stop, day type and period.

The order matters: trip, route, direction and time-band rows are summed to
the stop first (per day for daily data, per period otherwise), and only then
averaged, so an average is a per-day figure and never a per-trip one.  All
grouping is hash aggregation with map-side partial aggregates, so a hot stop
or dataset shrinks to one partial row per task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stopcounts.functions import calendar as cal
from stopcounts.functions import text

MEASURES = ("boardings", "alightings", "ridership")
AVG_COLUMNS = tuple(f"avg_daily_{m}" for m in MEASURES)
AVERAGE_OUTPUT = ("dataset_id", "stop_key", "day_type", "start_date", "end_date", *AVG_COLUMNS)
PERIOD_KEYS = ("dataset_id", "stop_key", "start_date", "end_date", "day_type")


def stop_key(stop_id: Column, stop_name: Column) -> Column:
    """``id:<stop_id>``, else ``name:<normalised name>``; IDs and names never merge."""
    return F.when(stop_id.isNotNull(), F.concat(F.lit("id:"), stop_id)).when(
        stop_name.isNotNull(), F.concat(F.lit("name:"), text.name_key(stop_name))
    )


def with_stop_key(df: DataFrame) -> DataFrame:
    """Add ``stop_key`` unless the rows already carry one (e.g. a resolved final key)."""
    if "stop_key" in df.columns:
        return df
    return df.withColumn("stop_key", stop_key(F.col("stop_id"), F.col("stop_name")))


def per_dataset(df: DataFrame) -> DataFrame:
    """Broadcast hint for a per-dataset aggregate.

    Its rows are bounded by the registered datasets, a small size-checked
    dimension, so the hint is safe at any data size.
    """
    return F.broadcast(df)


def _sums(measures=MEASURES):
    return [F.sum(m).alias(m) for m in measures]


def sum_to_stop(clean_daily: DataFrame) -> DataFrame:
    """One row per dataset, stop key and service date with each measure summed.

    Sums ignore nulls and are null when all inputs are null; ``source_rows``
    counts the rows summed.  The day type depends on the date alone, so it is
    a grouping key and the whole aggregate stays a hash aggregate.
    """
    return (
        with_stop_key(clean_daily)
        .groupBy("dataset_id", "stop_key", "service_date", "day_type")
        .agg(*_sums(), F.count(F.lit(1)).alias("source_rows"))
        .select("dataset_id", "stop_key", "service_date", "day_type", *MEASURES, "source_rows")
    )


def sum_trips(clean_daily: DataFrame) -> DataFrame:
    """Daily rows with the trips and routes of a file, stop and service date summed.

    Stop fields stay as the agency gave them.  ``route_id``, ``route_name`` and ``direction``
    only tell whether any row had a value (true or null).  Clean rows lie together by file and
    date, so nothing is shuffled, and later steps read stop-days instead of every trip.  A file
    is known by its name and dataset or by a number, ``file``.
    """
    keys = [c for c in ("file", "dataset_name", "src_file", "dataset_id", "service_date", "day_type", "stop_id", "stop_name", "stop_lat", "stop_lon")
            if c in clean_daily.columns]
    given = [F.max(F.when(F.col(c).isNotNull(), True)).alias(c) for c in ("route_id", "route_name", "direction")]
    return clean_daily.groupBy(*keys).agg(*_sums(), *given).drop("dataset_name", "src_file")


def dataset_date_range(daily: DataFrame, date_col: str = "service_date") -> DataFrame:
    """First and last date per dataset (one row per dataset)."""
    return daily.groupBy("dataset_id").agg(F.min(date_col).alias("start_date"), F.max(date_col).alias("end_date"))


def _averages(df: DataFrame, keys) -> DataFrame:
    return df.groupBy(*keys).agg(*[F.avg(m).alias(f"avg_daily_{m}") for m in MEASURES])


def avg_from_daily(stop_days: DataFrame, ranges: DataFrame | None = None) -> DataFrame:
    """Mean of the daily stop sums per dataset, stop and day type.

    The denominator is the days with a non-null sum (a missing day is not a
    zero).  The period is the dataset's whole collected range, which ``ranges``
    may give (see :func:`dataset_date_range`) so that ``stop_days`` is built only once.
    """
    bounds = per_dataset(dataset_date_range(stop_days) if ranges is None else ranges)
    avg = _averages(stop_days, ("dataset_id", "stop_key", "day_type"))
    return avg.join(bounds, "dataset_id").select(*AVERAGE_OUTPUT)


def monthly_stop_averages(stop_days: DataFrame) -> DataFrame:
    """Mean of the daily stop sums per calendar month and day type."""
    df = stop_days.withColumn("start_date", cal.month_start(F.col("service_date")))
    avg = _averages(df, ("dataset_id", "stop_key", "day_type", "start_date"))
    return avg.withColumn("end_date", F.last_day("start_date")).select(*AVERAGE_OUTPUT)


def fiscal_year_stop_averages(stop_days: DataFrame) -> DataFrame:
    """Mean of the daily stop sums per fiscal year (1 July to 30 June) and day type."""
    df = stop_days.withColumn("start_date", cal.fiscal_year_start(F.col("service_date")))
    avg = _averages(df, ("dataset_id", "stop_key", "day_type", "start_date"))
    return avg.withColumn("end_date", F.date_sub(F.add_months("start_date", 12), 1)).select(*AVERAGE_OUTPUT)


def keep_latest_period(df: DataFrame) -> DataFrame:
    """Rows of each dataset's latest period (greatest end, then greatest start).

    The period is chosen per dataset from a one-row-per-dataset aggregate, so a
    stop without a row in that period drops out.
    """
    latest = per_dataset(
        df.groupBy("dataset_id")
        .agg(F.max(F.struct("end_date", "start_date")).alias("_p"))
        .select("dataset_id", F.col("_p.start_date").alias("start_date"), F.col("_p.end_date").alias("end_date"))
    )
    return df.join(latest, ["dataset_id", "start_date", "end_date"], "left_semi")


def _period_sums(df: DataFrame, measures=MEASURES) -> DataFrame:
    return with_stop_key(df).groupBy(*PERIOD_KEYS).agg(*_sums(measures))


def avg_from_total(periods: DataFrame) -> DataFrame:
    """Period totals divided by the calendar days of their day type in the period.

    Saturday and Sunday totals are added into ``weekend``.  Day counts are
    closed-form per row; a period without days of the type gives null.
    """
    rows = periods.where(F.col("measure") == "total").withColumn(
        "day_type", F.when(F.col("day_type").isin("saturday", "sunday"), F.lit("weekend")).otherwise(F.col("day_type"))
    )
    sums = _period_sums(rows)
    days = cal.days_of_type(F.col("start_date"), F.col("end_date"), F.col("day_type"))
    return sums.select(
        *PERIOD_KEYS, *[F.try_divide(F.col(m), days).alias(f"avg_daily_{m}") for m in MEASURES]
    ).select(*AVERAGE_OUTPUT)


def weight_weekend(avgs: DataFrame) -> DataFrame:
    """Merge Saturday and Sunday averages of one stop and period into ``weekend``.

    Weighted by the number of Saturdays and Sundays in the period; when one of
    the two is null the other is used.  Other day types pass unchanged.
    """
    keys = ("dataset_id", "stop_key", "start_date", "end_date")
    sat_sun = avgs.where(F.col("day_type").isin("saturday", "sunday"))
    others = avgs.where(~F.col("day_type").isin("saturday", "sunday") | F.col("day_type").isNull())
    wide = sat_sun.groupBy(*keys).agg(*[
        F.max(F.when(F.col("day_type") == d, F.col(c))).alias(f"_{d}_{c}")
        for d in ("saturday", "sunday") for c in AVG_COLUMNS
    ])
    n_sat = cal.saturdays(F.col("start_date"), F.col("end_date"))
    n_sun = cal.sundays(F.col("start_date"), F.col("end_date"))

    def merged(c: str) -> Column:
        sat, sun = F.col(f"_saturday_{c}"), F.col(f"_sunday_{c}")
        weighted = F.try_divide(sat * n_sat + sun * n_sun, n_sat + n_sun)
        return F.when(sat.isNull(), sun).when(sun.isNull(), sat).otherwise(weighted).alias(c)

    weekend = wide.select(*keys, F.lit("weekend").alias("day_type"), *[merged(c) for c in AVG_COLUMNS])
    return others.select(*AVERAGE_OUTPUT).unionByName(weekend.select(*AVERAGE_OUTPUT))


def _as_averages(sums: DataFrame) -> DataFrame:
    return sums.select(*PERIOD_KEYS, *[F.col(m).alias(f"avg_daily_{m}") for m in MEASURES]).select(*AVERAGE_OUTPUT)


def reported_avg(periods: DataFrame, wide: DataFrame, features: DataFrame | None = None) -> DataFrame:
    """Agency-reported average daily values, summed over trips and routes to the stop.

    Inputs are period rows with measure ``avg_daily``, per-day-type wide rows
    and (optionally) GeoJSON weekday averages.  Saturday and Sunday become one
    weighted ``weekend`` value.
    """
    cols = ("dataset_id", "stop_key", "start_date", "end_date", "day_type", *MEASURES)
    parts = [
        with_stop_key(periods.where(F.col("measure") == "avg_daily")).select(*cols),
        with_stop_key(wide.withColumn("ridership", F.lit(None).cast("double"))).select(*cols),
    ]
    if features is not None:
        parts.append(with_stop_key(features).select(*cols))
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    return weight_weekend(_as_averages(_period_sums(rows)))


def sum_time_bands(periods: DataFrame) -> DataFrame:
    """Add disjoint time-of-day band averages into one daily average per stop and period."""
    rows = periods.where(F.col("measure") == "avg_time_of_day")
    return _as_averages(_period_sums(rows))


def count_transactions(taps: DataFrame, holidays: DataFrame) -> DataFrame:
    """Daily ridership per stop from distinct taps (one tap is one ride).

    Counting happens before the day type is attached, so the holiday join runs
    on the small daily result.
    """
    counts = (
        taps.where(F.col("stop_id").isNotNull())
        .groupBy("dataset_id", "stop_id", "service_date")
        .agg(F.count(F.lit(1)).cast("double").alias("ridership"))
    )
    return daily_tap_counts(counts, holidays)


def daily_tap_counts(counts: DataFrame, holidays: DataFrame) -> DataFrame:
    """Tap counts per stop and service date with the stop's key and the day type."""
    keyed = counts.withColumn("stop_key", F.concat(F.lit("id:"), F.col("stop_id")))
    return cal.with_day_type(keyed, "service_date", holidays).select(
        "dataset_id", "stop_key", "service_date", "day_type", "ridership"
    )


def tap_stop_averages(tap_days: DataFrame, taps: DataFrame) -> DataFrame:
    """Mean daily tap count per stop and day type over days with taps.

    The period is the first to last service date of all the dataset's taps.
    """
    bounds = per_dataset(dataset_date_range(taps))
    avg = tap_days.groupBy("dataset_id", "stop_key", "day_type").agg(F.avg("ridership").alias("avg_daily_ridership"))
    return (
        avg.join(bounds, "dataset_id")
        .withColumn("avg_daily_boardings", F.lit(None).cast("double"))
        .withColumn("avg_daily_alightings", F.lit(None).cast("double"))
        .select(*AVERAGE_OUTPUT)
    )
