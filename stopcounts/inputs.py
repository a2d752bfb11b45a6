"""Access to the input tables of one run, all stored as Parquet in one folder.

``Inputs(spark, folder)`` reads ``<folder>/<table>.parquet`` lazily, so a job
only scans the tables (and, through Catalyst's column pruning, the columns)
it uses.  The two fixed dimensions, the dataset registry and the holiday
calendar, are offered size-checked for broadcast joins.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stopcounts.config import bounded_broadcast
from stopcounts.functions.keys import dataset_id

TABLES = (
    "ridership_submissions",
    "stop_day_counts",
    "period_counts",
    "wide_stop_averages",
    "fare_taps",
    "feed_stops",
    "feed_shapes",
    "holiday_dates",
    "source_columns",
    "agency_file_lines",
    "date_column_lines",
    "stop_features",
)


class Inputs:
    """Lazy handles on the input tables found in ``folder``.

    With ``before``, rows that arrived at that moment or later are left out, as if the
    tables had been read then; tables without a time of arrival are whole.
    """

    def __init__(self, spark: SparkSession, folder: str, before: dt.datetime | None = None):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.before = before

    def table(self, name: str) -> DataFrame:
        df = self.spark.read.parquet(f"{self.folder}/{name}.parquet")
        arrival = next((c for c in ("loaded_at", "received_at") if c in df.columns), None)
        return df.where(F.col(arrival) < F.lit(self.before)) if self.before and arrival else df

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLES:
            return self.table(name)
        raise AttributeError(name)

    @cached_property
    def registry(self) -> DataFrame:
        """Registered datasets with their key; hinted for broadcast when small."""
        reg = self.table("ridership_submissions").withColumn(
            "dataset_id", dataset_id(F.col("dataset_name"))
        )
        return bounded_broadcast(reg)

    @cached_property
    def holidays(self) -> DataFrame:
        """Distinct holiday dates; hinted for broadcast when small."""
        hol = (
            self.table("holiday_dates")
            .select(F.col("holiday_date"))
            .where(F.col("holiday_date").isNotNull())
            .distinct()
        )
        return bounded_broadcast(hol)
