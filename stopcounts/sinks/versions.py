"""Publishing by version: write a complete new copy, then switch a pointer.

Writers without Spark's own overwrite (GeoParquet files, zipped shapefiles)
publish into a fresh ``<root>/v-<id>`` folder; once every file is in place a
one-line ``<root>/_current`` table naming it is replaced with Spark's
overwrite.  Readers follow the pointer, so they see the old copy or the new
one, never a mixture, and nothing is deleted in the process.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import SparkSession


def new_version(root: str) -> tuple[str, str]:
    """(version id, folder) for a new copy under ``root``."""
    vid = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S") + "-" + uuid.uuid4().hex[:8]
    return vid, f"{root.rstrip('/')}/v-{vid}"


def set_current(spark: SparkSession, root: str, version: str) -> None:
    spark.createDataFrame([(version,)], "version string").coalesce(1).write.mode("overwrite").parquet(
        f"{root.rstrip('/')}/_current"
    )


def current_folder(spark: SparkSession, root: str) -> str:
    """Folder of the copy the pointer names."""
    row = spark.read.parquet(f"{root.rstrip('/')}/_current").first()
    if row is None:
        raise FileNotFoundError(f"no published version under {root}")
    return f"{root.rstrip('/')}/v-{row['version']}"
