"""Session-level helpers: where jobs write, and size-checked broadcasts."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest row count a dimension may have before it is no longer hinted for
# broadcast.  Registries, holiday calendars and per-dataset aggregates sit far
# below it; anything above falls back to the optimizer's own choice.
BROADCAST_ROW_LIMIT = 100_000


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder jobs may write intermediate and output tables to.

    It is ``spark.checkpoint.dir``.  A local session without the setting gets a
    fresh folder of its own (and the setting is filled in); on a cluster the
    setting is required, because a machine-local folder is not shared.
    """
    conf = spark.sparkContext.getConf()
    folder = conf.get("spark.checkpoint.dir", None) or _runtime_conf(spark)
    if folder:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(folder)
        return folder.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir must name a shared folder when running on a cluster"
        )
    folder = tempfile.mkdtemp(prefix="stopcounts-")
    spark.conf.set("spark.checkpoint.dir", folder)
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def _runtime_conf(spark: SparkSession) -> str | None:
    try:
        return spark.conf.get("spark.checkpoint.dir", None)
    except Exception:
        return None


def output_path(spark: SparkSession, *parts: str) -> str:
    """A stable location under the shared folder, e.g. for a published table."""
    return "/".join([shared_dir(spark), "stopcounts", *parts])


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unique location under the shared folder for one run's scratch table."""
    return output_path(spark, "scratch", f"{name}-{uuid.uuid4().hex[:12]}")


def local_path(path: str) -> str:
    """Filesystem path for a ``file:`` URI or plain path (used by Python writers)."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path


def is_local_fs(path: str) -> bool:
    return "://" not in path or path.startswith("file:")


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Hint ``df`` for broadcast only after checking it has at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows.  Above the bound the frame is
    returned unhinted and the optimizer (with adaptive execution) picks a
    shuffle join instead.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def materialize(df: DataFrame, spark: SparkSession, name: str) -> DataFrame:
    """Write ``df`` to a fresh Parquet table in the shared folder and read it back.

    This cuts the lineage at a stage boundary that several later steps reuse,
    and survives executor loss (unlike a local checkpoint).
    """
    path = fresh_path(spark, name)
    df.write.mode("overwrite").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def ensure_dir(path: str) -> None:
    if is_local_fs(path):
        os.makedirs(local_path(path), exist_ok=True)


def reuse(df: DataFrame) -> DataFrame:
    """Persist a table that several branches of one job read (memory, spilling to disk).

    Lost blocks are recomputed from lineage, so this survives executor loss.
    """
    from pyspark import StorageLevel

    return df.persist(StorageLevel.MEMORY_AND_DISK)

