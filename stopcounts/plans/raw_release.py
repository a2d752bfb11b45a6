"""The stop-level release straight from the lines of agency files.

Lines already conform to the shared schema (:mod:`stopcounts.operators.agency_lines`).
Here each gets its dates, as its dataset's measure asks for, and its stop; lines
that lack something are set aside with the first reason.  Every line is either used
or set aside.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stopcounts import config
from stopcounts.functions import calendar as cal
from stopcounts.functions.text import trim_space
from stopcounts.inputs import Inputs
from stopcounts.operators.aggregate import MEASURES
from stopcounts.operators.standardize import clean_stop_fields
from stopcounts.plans import release as rel
from stopcounts.plans.publish import RELEASE_SCHEMA
from stopcounts.sinks import files

PERIOD_MEASURES = ("total", "avg_daily", "avg_time_of_day")
REJECTED_COLUMNS = ("dataset_name", "file_name", "line_no", "reason")

_MONTHS = ("jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec")
_MONTH = rf"^({'|'.join(_MONTHS)}) ([0-9]{{4}})$"
_FISCAL_YEAR = "^fy([0-9]{2})-([0-9]{2})$"


def _plain(label: Column) -> Column:
    return F.lower(trim_space(label))


def named_period(label: Column) -> Column:
    """``start`` and ``end`` of a month (``Mar 2025``) or fiscal year (``FY24-25``); null for other texts."""
    text = _plain(label)
    month = F.make_date(F.regexp_extract(text, _MONTH, 2).try_cast("int"),
                        F.array_position(F.array(*map(F.lit, _MONTHS)), F.regexp_extract(text, _MONTH, 1)).cast("int"), F.lit(1))
    first, second = (F.regexp_extract(text, _FISCAL_YEAR, k).try_cast("int") for k in (1, 2))
    year = F.make_date(first + 2000, F.lit(7), F.lit(1))

    def period(start: Column, end: Column) -> Column:
        return F.struct(start.alias("start"), end.alias("end"))

    return F.when(text.rlike(_MONTH), period(month, F.last_day(month))).when(
        text.rlike(_FISCAL_YEAR) & ((first + 1) % 100 == second), period(year, F.date_sub(F.add_months(year, 12), 1)))


def label_periods(period_counts: DataFrame) -> DataFrame:
    """The period that each dataset means by a label, where its rows agree on one."""
    pairs = period_counts.where("period_start <= period_end").groupBy("dataset_name", _plain(F.col("period_label")).alias("label")).agg(
        F.min(F.struct("period_start", "period_end")).alias("low"), F.max(F.struct("period_start", "period_end")).alias("high"))
    return pairs.where("low = high").select("dataset_name", "label", F.struct(
        F.col("low.period_start").alias("start"), F.col("low.period_end").alias("end")).alias("meant"))


def checked_lines(lines: DataFrame, registry: DataFrame, period_counts: DataFrame, holidays: DataFrame) -> DataFrame:
    """Lines in the shared schema with ``dataset_id``, ``measure``, dates, cleaned stop fields and ``reason`` (null if usable)."""
    known = registry.select("dataset_name", "dataset_id", F.col("ridership_measure").alias("measure"), F.lit(True).alias("known"))
    rows = lines.withColumn("label", _plain(F.col("period"))).join(known, "dataset_name", "left")
    rows = rows.join(config.bounded_broadcast(label_periods(period_counts)), ["dataset_name", "label"], "left")
    own = F.when(F.col("measure").isin(*PERIOD_MEASURES), F.coalesce(named_period(F.col("period")), F.col("meant")))
    rows = clean_stop_fields(rows.withColumn("reported", own))
    is_daily = F.col("measure") == "daily"
    dated = F.when(is_daily, F.col("service_date").isNotNull()).otherwise(F.col("reported").isNotNull())
    reason = (F.when(F.col("known").isNull(), "unknown_dataset")
              .when(~F.coalesce(F.col("measure").isin("daily", *PERIOD_MEASURES), F.lit(False)), "other_measure")
              .when(~dated, "no_date")
              .when(F.col("stop_id").isNull() & F.col("stop_name").isNull(), "no_stop")
              .when(reduce(Column.__or__, [F.coalesce(F.col(m) < 0, F.lit(False)) for m in MEASURES]), "negative_value"))
    rows = rows.withColumns({"reason": reason, "raw_day_type": F.col("day_type"), "start_date": F.col("reported.start"), "end_date": F.col("reported.end")})
    rows = cal.with_day_type(rows, "service_date", holidays)
    day_type = F.when(is_daily, F.col("day_type")).otherwise(cal.period_day_type(F.col("raw_day_type")))
    return rows.withColumn("day_type", day_type).drop("known", "label", "meant", "reported", "raw_day_type", "_id_from_label")


def release_from_lines(spark: SparkSession, lines: DataFrame, t: Inputs, root: str) -> dict[str, DataFrame]:
    """Publish the release of ``lines`` as CSV under ``root``, with the rejected lines beside it; returns both read back.

    ``t`` supplies the registry, the holidays, the feed and the meaning of period labels.
    """
    checked = config.materialize(checked_lines(lines, t.registry, t.period_counts, t.holidays), spark, "checked_lines")
    files.write_parquet(checked.where("reason IS NOT NULL").select(*REJECTED_COLUMNS), f"{root}/rejected")
    usable = checked.where("reason IS NULL")
    none = usable.limit(0)
    shapes = {"daily": usable.where("measure = 'daily'"), "periods": usable.where("measure <> 'daily'"), "wide": none, "taps": none, "features": none}
    s = rel.Standardized(t, shapes)
    resolved = config.materialize(rel.resolve(s), spark, "resolved_stops")
    rel.stop_ridership_release(s, resolved).write.mode("overwrite").options(**files.CSV_OPTIONS).csv(f"{root}/csv")
    return {"release": files.read_table(spark, f"{root}/csv", RELEASE_SCHEMA, "csv"), "rejected": spark.read.parquet(f"{root}/rejected")}
