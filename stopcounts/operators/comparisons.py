"""Comparisons between releases, years and regions."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stopcounts.functions.geo import CA_ALBERS_METRES, point, reproject
from stopcounts.operators.aggregate import AVG_COLUMNS, MEASURES, stop_key
from stopcounts.operators.enrich import in_service_area

TOLERANCE = 1e-9  # of the larger value
CELL_M = 1000


def _differs(a: Column, b: Column) -> Column:
    close = F.abs(a - b) <= TOLERANCE * F.greatest(F.abs(a), F.abs(b))
    return ~F.coalesce(close, a.isNull() & b.isNull())


def release_diff(old: DataFrame, new: DataFrame) -> DataFrame:
    """Records added, removed or with another average between two releases.

    Records match by dataset, day type and stop key, null matching null; a new period
    alone is no change, nor is a difference of up to a billionth.  Sides can be swapped:
    added and removed then change places, and so do old and new values.
    """
    keys, values = ("dataset_id", "stop_key", "day_type"), ("start_date", "end_date", *AVG_COLUMNS)

    def side(df: DataFrame, name: str) -> DataFrame:
        keyed = df.withColumn("stop_key", stop_key(F.col("stop_id"), F.col("stop_name")))
        return keyed.select(*[F.col(k).alias(f"{name}_{k}") for k in keys], *[F.col(v).alias(f"{name}_{v}") for v in values], F.lit(True).alias(f"in_{name}"))

    match = reduce(Column.__and__, [F.col(f"old_{k}").eqNullSafe(F.col(f"new_{k}")) for k in keys])
    both = side(old, "old").join(side(new, "new"), match, "full_outer")
    change = F.when(F.col("in_old").isNull(), "added").when(F.col("in_new").isNull(), "removed").when(
        reduce(Column.__or__, [_differs(F.col(f"old_{c}"), F.col(f"new_{c}")) for c in AVG_COLUMNS]), "changed")
    return both.select(
        *[F.coalesce(f"new_{k}", f"old_{k}").alias(k) for k in keys], change.alias("change"),
        "old_start_date", "old_end_date", "new_start_date", "new_end_date", *[f"{s}_{c}" for c in AVG_COLUMNS for s in ("old", "new")],
    ).where(F.col("change").isNotNull())


def year_over_year(monthly: DataFrame) -> DataFrame:
    """Each dataset's activity per month against the same month a year earlier, over the stops with a value in both.

    ``monthly`` comes from :func:`stopcounts.operators.aggregate.monthly_stop_averages`.
    Every average is sent to its own month and to the one a year later, so that the
    comparison is one sum over stop, month and measure instead of a join.
    """
    values = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(f"avg_daily_{m}").alias("value")) for m in MEASURES])
    long = monthly.select("dataset_id", "stop_key", "day_type", "start_date", F.inline(values)).where(F.col("value").isNotNull())
    sides = F.array(F.struct(F.col("start_date").alias("month"), F.col("value").alias("now"), F.lit(None).cast("double").alias("before")),
                    F.struct(F.add_months("start_date", 12).alias("month"), F.lit(None).cast("double").alias("now"), F.col("value").alias("before")))
    pairs = long.select("dataset_id", "stop_key", "day_type", "measure", F.inline(sides)).groupBy(
        "dataset_id", "stop_key", "day_type", "measure", "month").agg(F.max("now").alias("now"), F.max("before").alias("before"))
    return pairs.where("now IS NOT NULL AND before IS NOT NULL").groupBy("dataset_id", "month", "day_type", "measure").agg(
        F.count("*").alias("stops_compared"), F.sum("before").alias("total_before"), F.sum("now").alias("total_now"),
    ).withColumn("ratio", F.try_divide("total_now", "total_before"))


def activity_by_grid_cell(release: DataFrame, cell_m: int = CELL_M) -> DataFrame:
    """Released activity summed per square cell of California Albers and day type, over all agencies.

    Records without coordinates, or outside the service area, share one cell without numbers.
    """
    place = reproject(point(F.col("stop_lon"), F.col("stop_lat")), CA_ALBERS_METRES)
    inside = in_service_area(F.col("stop_lat"), F.col("stop_lon"))
    cells = release.withColumns({f"cell_{axis}": F.when(inside, F.floor(place[axis] / cell_m)) for axis in ("x", "y")})
    return cells.groupBy("cell_x", "cell_y", "day_type").agg(
        F.count("*").alias("stops"), F.count_distinct("dataset_id").alias("datasets"), *[F.sum(c).alias(f"total_{c}") for c in AVG_COLUMNS])
