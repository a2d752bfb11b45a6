"""Parquet and CSV tables: stored tables, partition replacement, release CSV, copies.

Spark-native writers replace a destination through Spark's own overwrite
(``mode("overwrite")``) and its commit protocol, so a failed or restarted
job leaves no partial or doubled output.  Files this module moves or
removes itself are only the ones it created in the same call.
"""

from __future__ import annotations

import uuid

import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

CSV_OPTIONS = {
    "header": "true", "escape": '"', "quote": '"', "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
}
# Stands for a quoted empty field while reading, so that empty text and null stay apart.
EMPTY_FIELD = "\u0001"


def read_exact_csv(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read CSV that this module wrote: blanks at the edges, empty texts and nulls as they were."""
    reader = spark.read.options(**CSV_OPTIONS).option("emptyValue", EMPTY_FIELD)
    df = (reader.schema(schema) if schema is not None else reader).csv(path)
    return df.select(*[
        F.when(F.col(f"`{f.name}`") == EMPTY_FIELD, "").otherwise(F.col(f"`{f.name}`")).alias(f.name)
        if f.dataType.simpleString() == "string" else F.col(f"`{f.name}`") for f in df.schema.fields])


def filesystem(path: str):
    """(pyarrow filesystem, path within it) for a local path or URI."""
    if "://" not in path and not path.startswith("file:"):
        return pafs.LocalFileSystem(), path
    return pafs.FileSystem.from_uri(path)


def path_exists(path: str) -> bool:
    """Whether a file or folder exists at ``path``."""
    fs, p = filesystem(path)
    return fs.get_file_info(p).type != pafs.FileType.NotFound


def write_parquet(df: DataFrame, path: str, partition_by=(), mode: str = "overwrite") -> None:
    """Store ``df`` as Parquet, replacing the whole table (or appending with ``mode``)."""
    writer = df.write.mode(mode).option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def replace_partition(df: DataFrame, path: str, column: str, value: str) -> None:
    """Replace the partition ``column=value`` of the table at ``path`` with ``df``.

    Other partitions are left untouched.  Without rows the partition becomes
    empty.  ``value`` must need no escaping in a path, like a dataset's key.
    """
    df.drop(column).write.mode("overwrite").parquet(f"{path.rstrip('/')}/{column}={value}")


def read_table(spark: SparkSession, path: str, schema: StructType, fmt: str = "parquet") -> DataFrame:
    """Read a stored table back with its declared column types and order."""
    if fmt == "parquet":
        df = spark.read.schema(schema).parquet(path)
    elif fmt == "csv":
        df = read_exact_csv(spark, path, schema)
    else:
        raise ValueError(f"unsupported format {fmt!r}")
    return df.select(*schema.fieldNames())


def publish_dataset(spark: SparkSession, src: str, dst: str, fmt: str, schema: StructType) -> DataFrame:
    """Copy the table at ``src`` to ``dst`` in ``fmt`` (``parquet`` or ``csv``).

    The destination is replaced as a whole; the source is only read.  Returns
    the copy read back with the source's types.
    """
    table = read_table(spark, src, schema)
    if fmt == "parquet":
        table.write.mode("overwrite").parquet(dst)
    elif fmt == "csv":
        table.write.mode("overwrite").options(**CSV_OPTIONS).csv(dst)
    else:
        raise ValueError(f"unsupported format {fmt!r}; expected 'parquet' or 'csv'")
    return read_table(spark, dst, schema, fmt)


def write_single_csv(df: DataFrame, folder: str, file_name: str, index_order=None) -> str:
    """Write a small table as exactly one headed CSV file ``folder/file_name``.

    With ``index_order`` a first, unnamed column numbers the rows 0, 1, 2...
    in that order.  Fields holding commas, quotes or line breaks are quoted
    with quotes doubled; nulls are empty.  Meant for bounded tables (one row
    per dataset), which fit one task.
    """
    out = df
    if index_order is not None:
        w = Window.orderBy(*index_order)
        out = df.select((F.row_number().over(w) - 1).alias("_index"), *df.columns)
        out = out.toDF("", *df.columns)
    staging = f"{folder.rstrip('/')}/_staging-{uuid.uuid4().hex}"
    out.coalesce(1).write.mode("overwrite").options(**CSV_OPTIONS).csv(staging)
    fs, base = filesystem(staging)
    parts = [f.path for f in fs.get_file_info(pafs.FileSelector(base)) if f.base_name.startswith("part-")]
    if len(parts) != 1:
        raise RuntimeError(f"expected one CSV part file, found {len(parts)}")
    target = f"{folder.rstrip('/')}/{file_name}"
    _, target_path = filesystem(target)
    fs.create_dir(target_path.rsplit("/", 1)[0], recursive=True)
    fs.move(parts[0], target_path)
    fs.delete_dir(base)
    return target


def read_metadata_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a metadata CSV: drop the unnamed index column, select by name, cast to ``schema``.

    Flag columns written as ``0.0`` / ``1.0`` read back as integers.
    """
    raw = read_exact_csv(spark, path)
    raw = raw.drop("_c0")
    cols = []
    for field in schema.fields:
        c = F.col(f"`{field.name}`")
        typ = field.dataType.simpleString()
        if typ == "int":
            cols.append(c.try_cast("double").cast("int").alias(field.name))
        else:
            cols.append(c.try_cast(typ).alias(field.name) if typ != "string" else c.alias(field.name))
    return raw.select(*cols)
