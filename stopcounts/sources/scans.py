"""Warehouse-style table scans with column lists, date ranges and predicates.

A scan is one lazy read -> filter -> project stage: the date range and any
extra condition are applied as separate ``where`` calls before the
projection, so Catalyst pushes them to the Parquet reader and prunes the
columns, and an ``OR`` in the condition can never widen the date range.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stopcounts.functions.geo import line_from_wkt, point_from_wkt

GEOMETRY_KINDS = ("point", "line")


def read_table(spark: SparkSession, source: str) -> DataFrame:
    """A catalog table (``catalog.db.table``) or a Parquet path."""
    if "/" in source or source.endswith(".parquet"):
        return spark.read.parquet(source)
    return spark.read.table(source)


def select_columns(df: DataFrame, columns=None) -> DataFrame:
    """The listed columns in order, or all of them."""
    return df if not columns else df.select(*columns)


def filter_date_range(df: DataFrame, date_col: str, start, end) -> DataFrame:
    """Rows whose date lies in [start, end], inclusive; null dates never match."""
    d = F.col(date_col).cast("date")
    cond = d.isNotNull()
    if start is not None:
        cond = cond & (d >= F.lit(_as_date(start)))
    if end is not None:
        cond = cond & (d <= F.lit(_as_date(end)))
    return df.where(cond)


def _as_date(v):
    return dt.date.fromisoformat(v) if isinstance(v, str) else v


def coerce_date(col: Column) -> Column:
    """A date column as a zone-less timestamp at midnight."""
    return col.cast("timestamp_ntz")


def with_geometry(df: DataFrame, geom_col: str, kind: str) -> DataFrame:
    """Replace WKT column ``geom_col`` by ``geometry`` (a point or a line)."""
    if kind not in GEOMETRY_KINDS:
        raise ValueError(f"unknown geometry kind {kind!r}; expected one of {GEOMETRY_KINDS}")
    build = point_from_wkt if kind == "point" else line_from_wkt
    out = df.withColumn("geometry", build(F.col(geom_col)))
    return out.drop(geom_col) if geom_col != "geometry" else out


def scan_table(df: DataFrame, date_col: str | None = None, start=None, end=None, columns=None,
               geom_col: str | None = None, geom_kind: str | None = None) -> DataFrame:
    """Whole table or a date range, chosen columns, the date as a timestamp, optional geometry."""
    return scan_table_filtered(df, date_col, start, end, columns, None, geom_col, geom_kind)


def scan_table_filtered(df: DataFrame, date_col: str | None = None, start=None, end=None, columns=None,
                        condition: str | None = None, geom_col: str | None = None,
                        geom_kind: str | None = None) -> DataFrame:
    """:func:`scan_table` with a free-form SQL condition that must also hold.

    Every argument is optional.  The condition is its own filter, so it is
    combined with the range by AND whatever its operators.
    """
    if date_col is not None:
        df = filter_date_range(df, date_col, start, end)
    if condition:
        df = df.where(F.expr(condition))
    df = select_columns(df, columns)
    if date_col is not None and date_col in df.columns:
        df = df.withColumn(date_col, coerce_date(F.col(date_col)))
    if geom_col is not None:
        df = with_geometry(df, geom_col, geom_kind or "point")
    return df
