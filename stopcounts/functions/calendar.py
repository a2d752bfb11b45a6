"""Calendar expressions: day types, reporting periods and day counts.

Day counts are closed-form (no date explosion), so a period of any length
costs the same.  Weekday numbers follow Spark's ``weekday``: 0 is Monday and
6 is Sunday.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stopcounts.functions.text import WHITESPACE

SATURDAY = 5
SUNDAY = 6
FISCAL_YEAR_START_MONTH = 7


def iso_weekday(d: Column) -> Column:
    """1 for Monday to 7 for Sunday."""
    return (F.weekday(d) + 1).cast("int")


def is_weekend(d: Column) -> Column:
    return F.weekday(d) >= SATURDAY


def with_day_type(df: DataFrame, date_col: str, holidays: DataFrame, out: str = "day_type") -> DataFrame:
    """Add ``holiday`` / ``weekend`` / ``weekday`` from the date; holiday beats weekend.

    ``holidays`` has one distinct ``holiday_date`` per row (a small dimension,
    joined by broadcast when its size allows).
    """
    hol = holidays.select(F.col("holiday_date").alias("_hol_date"), F.lit(True).alias("_is_hol"))
    joined = df.join(hol, F.col(date_col) == F.col("_hol_date"), "left")
    label = (
        F.when(F.col("_is_hol"), F.lit("holiday"))
        .when(is_weekend(F.col(date_col)), F.lit("weekend"))
        .when(F.col(date_col).isNotNull(), F.lit("weekday"))
    )
    return joined.withColumn(out, label).drop("_hol_date", "_is_hol")


def month_start(d: Column) -> Column:
    return F.trunc(d, "month")


def month_end(d: Column) -> Column:
    return F.last_day(d)


def fiscal_year_start(d: Column, start_month: int = FISCAL_YEAR_START_MONTH) -> Column:
    """First day of the fiscal year containing ``d``."""
    year = F.year(d) - F.when(F.month(d) < start_month, 1).otherwise(0)
    return F.make_date(year, F.lit(start_month), F.lit(1))


def fiscal_year_end(d: Column, start_month: int = FISCAL_YEAR_START_MONTH) -> Column:
    """Last day of the fiscal year containing ``d``."""
    return F.date_sub(F.add_months(fiscal_year_start(d, start_month), 12), 1)


def fiscal_year(d: Column, start_month: int = FISCAL_YEAR_START_MONTH) -> Column:
    """Calendar year in which the fiscal year containing ``d`` ends."""
    return F.year(fiscal_year_end(d, start_month)).cast("int")


def all_days(start: Column, end: Column) -> Column:
    """Days from ``start`` to ``end`` inclusive; null when reversed or unknown."""
    n = F.datediff(end, start) + 1
    return F.when(n >= 1, n.cast("int"))


def weekday_count(start: Column, end: Column, weekday: int) -> Column:
    """Number of dates with Spark ``weekday`` equal to ``weekday`` in [start, end]."""
    n = all_days(start, end)
    offset = F.pmod(F.lit(weekday) - F.weekday(start), F.lit(7))
    return F.when(n.isNotNull(), F.when(n > offset, F.floor((n - 1 - offset) / 7) + 1).otherwise(0).cast("int"))


def saturdays(start: Column, end: Column) -> Column:
    return weekday_count(start, end, SATURDAY)


def sundays(start: Column, end: Column) -> Column:
    return weekday_count(start, end, SUNDAY)


def mondays_to_fridays(start: Column, end: Column) -> Column:
    return (all_days(start, end) - saturdays(start, end) - sundays(start, end)).cast("int")


def days_of_type(start: Column, end: Column, day_type: Column) -> Column:
    """Calendar days of a day type in the period: ``all``, ``weekday`` or ``weekend``."""
    return (
        F.when(day_type == "all", all_days(start, end))
        .when(day_type == "weekday", mondays_to_fridays(start, end))
        .when(day_type == "weekend", saturdays(start, end) + sundays(start, end))
        .when(day_type == "saturday", saturdays(start, end))
        .when(day_type == "sunday", sundays(start, end))
    )


# Raw day-type labels of period submissions and the day type each stands for.
PERIOD_DAY_TYPE_LABELS = {
    "weekday": "weekday",
    "wkdy": "weekday",
    "saturday": "saturday",
    "sat": "saturday",
    "sunday": "sunday",
    "sun": "sunday",
    "weekend": "weekend",
    "all": "all",
}


def period_day_type(label: Column) -> Column:
    """Normalised day type of a period row's raw label; a missing label means ``all``."""
    key = F.lower(F.trim(label, F.lit(WHITESPACE)))
    mapping = F.create_map(*[F.lit(x) for kv in PERIOD_DAY_TYPE_LABELS.items() for x in kv])
    return F.when(label.isNull(), F.lit("all")).otherwise(F.coalesce(mapping[key], key))
