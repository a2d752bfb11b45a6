"""Ingest jobs: agency files into raw Parquet (or GeoParquet) tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stopcounts.functions.text import snake_case_name
from stopcounts.sinks.files import write_parquet
from stopcounts.sinks.geoparquet import with_wkb, write_geoparquet
from stopcounts.sources.csv import read_agency_csv
from stopcounts.sources.workbooks import read_workbooks


def ingest_csv(spark: SparkSession, paths, dst: str) -> DataFrame:
    """Agency CSV files -> snake-case column names -> Parquet at ``dst`` (replaced).

    Files may differ in the order and number of their columns.  Names that
    collide after snake-casing fail the ingest with an error naming the columns.
    Returns the stored table read back.
    """
    out = read_agency_csv(spark, paths, name=snake_case_name)
    write_parquet(out, dst)
    return spark.read.schema(out.schema).parquet(dst)


def combine_csv(spark: SparkSession, paths, dst: str) -> tuple[DataFrame, list[tuple[str, list[str]]]]:
    """All CSV files of a dataset as one stored table with snake-case columns, and the rejected files.

    A file whose columns collide under their snake-case names gives neither rows nor
    columns; it is returned with the headers in question.
    """
    rejected: list[tuple[str, list[str]]] = []
    table = read_agency_csv(spark, paths, name=snake_case_name, rejected=rejected)
    write_parquet(table, dst)
    return spark.read.schema(table.schema).parquet(dst), rejected


def ingest_workbooks(spark: SparkSession, src: str, dst: str, columns=None) -> DataFrame:
    """A folder of Excel workbooks -> one Parquet table at ``dst``, header names unchanged."""
    table = read_workbooks(spark, src, columns)
    write_parquet(table, dst)
    return spark.read.schema(table.schema).parquet(dst)


def ingest_workbooks_geo(spark: SparkSession, src: str, dst: str, x: str = "x", y: str = "y") -> DataFrame:
    """Workbooks with longitude ``x`` and latitude ``y`` -> GeoParquet points in WGS84 at ``dst``.

    ``dst`` must be a new folder (publish new copies with
    :mod:`stopcounts.sinks.versions`).  Returns the stored table read back.
    """
    table = read_workbooks(spark, src)
    lon, lat = F.col(f"`{x}`").try_cast("double"), F.col(f"`{y}`").try_cast("double")
    geo = table.withColumn("_lon", lon).withColumn("_lat", lat)
    geo = with_wkb(geo, "_lon", "_lat").drop("_lon", "_lat")
    write_geoparquet(geo, dst)
    return spark.read.schema(geo.schema).parquet(dst)
