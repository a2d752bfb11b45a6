"""Calendar tables: day-type labels per date, reporting periods and day counts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stopcounts.functions import calendar as cal


def day_type_labels(spark: SparkSession, holidays: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """One row per calendar date in [first, last] with ISO weekday and day type."""
    dates = spark.range(1).select(
        F.explode(F.sequence(F.lit(first), F.lit(last), F.expr("interval 1 day"))).alias("service_date")
    )
    labelled = cal.with_day_type(dates, "service_date", holidays)
    return labelled.select("service_date", cal.iso_weekday(F.col("service_date")).alias("iso_weekday"), "day_type")


def reporting_periods(dates: DataFrame, date_col: str = "service_date") -> DataFrame:
    """Month and fiscal-year bounds of each distinct non-null date."""
    d = F.col(date_col)
    return (
        dates.select(d.alias("service_date")).where(F.col("service_date").isNotNull()).distinct()
        .select(
            "service_date",
            cal.month_start(F.col("service_date")).alias("month_start"),
            cal.month_end(F.col("service_date")).alias("month_end"),
            cal.fiscal_year_start(F.col("service_date")).alias("fiscal_year_start"),
            cal.fiscal_year_end(F.col("service_date")).alias("fiscal_year_end"),
            cal.fiscal_year(F.col("service_date")).alias("fiscal_year"),
        )
    )


def days_in_period(periods: DataFrame, holidays: DataFrame) -> DataFrame:
    """Day counts of each distinct (period_start, period_end); null when reversed.

    Weekday counts are closed-form.  Holidays are counted with a range join
    against the holiday calendar, a small fixed dimension (broadcast when the
    caller's size check allowed it).
    """
    p = (
        periods.select("period_start", "period_end")
        .where(F.col("period_start").isNotNull() & F.col("period_end").isNotNull())
        .distinct()
    )
    s, e = F.col("period_start"), F.col("period_end")
    counted = p.select(
        "period_start", "period_end",
        cal.all_days(s, e).alias("all_days"),
        cal.mondays_to_fridays(s, e).alias("mondays_to_fridays"),
        cal.saturdays(s, e).alias("saturdays"),
        cal.sundays(s, e).alias("sundays"),
    )
    hol = holidays.select(F.col("holiday_date"))
    in_period = (
        p.join(hol, (F.col("holiday_date") >= s) & (F.col("holiday_date") <= e))
        .groupBy("period_start", "period_end")
        .agg(F.count_distinct("holiday_date").alias("holidays"))
    )
    return counted.join(in_period, ["period_start", "period_end"], "left").select(
        "period_start", "period_end", "all_days", "mondays_to_fridays", "saturdays", "sundays",
        F.when(F.col("all_days").isNotNull(), F.coalesce(F.col("holidays"), F.lit(0))).cast("int").alias("holidays"),
    )
