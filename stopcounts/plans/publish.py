"""Publishing the release: stored tables, CSV files and public copies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DateType, DoubleType, IntegerType, StringType, StructField, StructType

from stopcounts import config
from stopcounts.inputs import Inputs
from stopcounts.operators import standardize as std
from stopcounts.plans import release as rel
from stopcounts.sinks import files

METADATA_FILE = "ridership_dataset_metadata.csv"

_TYPES = {"string": StringType(), "double": DoubleType(), "date": DateType(), "int": IntegerType()}


def _schema(spec) -> StructType:
    return StructType([StructField(name, _TYPES[typ], True) for name, typ in spec])


RELEASE_SCHEMA = _schema([
    ("record_id", "string"), ("dataset_id", "string"), ("organization_name", "string"),
    ("service_name", "string"), ("stop_id", "string"), ("stop_name", "string"),
    ("stop_lat", "double"), ("stop_lon", "double"), ("avg_daily_boardings", "double"),
    ("avg_daily_alightings", "double"), ("avg_daily_ridership", "double"), ("day_type", "string"),
    ("avg_daily_method", "string"), ("start_date", "date"), ("end_date", "date"),
])

METADATA_SCHEMA = _schema(
    [("dataset_id", "string"), ("dataset_name", "string"), ("organization_name", "string"),
     ("service_name", "string"), ("start_date_collected", "date"), ("end_date_collected", "date"),
     ("reporting_unit", "string"), ("ridership_measure", "string"), ("geographic_grain", "string"),
     ("notes", "string")]
    + [(f"{f}_exists", "int") for f in rel.FLAG_FIELDS]
    + [("gtfs_url", "string"), ("gtfs_snapshot_date", "date"), ("gtfs_dataset_name", "string"),
       ("stop_name_from_gtfs", "int"), ("stop_coords_from_gtfs", "int")]
)


def staged_inputs(spark: SparkSession, t: Inputs) -> rel.Standardized:
    """Standardise every shape once and store it as a table in the shared folder.

    Later steps (stop resolution, averages, profiles) read these stored tables
    instead of recomputing the deduplication shuffles, and their plans start
    from a plain Parquet scan.  Daily rows are stored with their trips summed.
    """
    s = rel.Standardized(t, {"daily": std.clean_stop_days(t.stop_day_counts, t.registry, t.holidays)})
    return rel.Standardized(t, {name: config.materialize(getattr(s, name), spark, name) for name in s.SHAPES})


def publish_release(spark: SparkSession, t: Inputs, root: str) -> dict[str, DataFrame]:
    """Build and store the release under ``root``.

    Writes ``root/parquet`` and ``root/csv`` (the stop-level table, replaced as
    a whole) and ``root/ridership_dataset_metadata.csv`` beside them.  Returns
    the stored tables read back.
    """
    s = staged_inputs(spark, t)
    resolved = config.materialize(rel.resolve(s), spark, "resolved_stops")
    table = rel.stop_ridership_release(s, resolved)
    files.write_parquet(table, f"{root}/parquet")
    stored = files.read_table(spark, f"{root}/parquet", RELEASE_SCHEMA)
    stored.write.mode("overwrite").options(**files.CSV_OPTIONS).csv(f"{root}/csv")
    meta = rel.metadata_release(t, s, resolved)
    files.write_single_csv(meta, root, METADATA_FILE, index_order=["dataset_id"])
    return {
        "release": stored,
        "metadata": files.read_metadata_csv(spark, f"{root}/{METADATA_FILE}", METADATA_SCHEMA),
    }


def release_csv_roundtrip(spark: SparkSession, t: Inputs, folder: str) -> DataFrame:
    """Write the metadata table as one CSV file in the published layout and read it back."""
    meta = rel.metadata_release(t, rel.standardize(t))
    files.write_single_csv(meta, folder, METADATA_FILE, index_order=["dataset_id"])
    return files.read_metadata_csv(spark, f"{folder}/{METADATA_FILE}", METADATA_SCHEMA)


def publish_release_copy(spark: SparkSession, release_path: str, dst: str, fmt: str) -> DataFrame:
    """Copy the stored release to a public location in ``fmt``; returns the copy read back."""
    return files.publish_dataset(spark, release_path, dst, fmt, RELEASE_SCHEMA)
