"""Tables that the corpus operators stage, and joins with a side of checked size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stopcounts.config import fresh_path

# Rows of a few numbers that may be broadcast: at most some 60 MB in each executor.
BROADCAST_ROWS = 1_000_000
BATCH_BYTES = "4m"


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the cluster's shared folder and read it from there.

    Later steps then start from stored rows, also after an executor is lost.
    """
    path = fresh_path(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small_or_shuffled(df: DataFrame, limit: int = BROADCAST_ROWS) -> DataFrame:
    """Hint a stored table for broadcast if it has at most ``limit`` rows; else leave the join to Spark."""
    return F.broadcast(df) if df.count() <= limit else df


def in_small_batches(docs: DataFrame) -> DataFrame:
    """``docs``; from now on its session hands Python batches of a few megabytes, however long texts are.

    A batch is otherwise bounded by rows alone, and both the executor and its
    Python workers hold several of them.  A bound that the session already has stays.
    """
    bound = "spark.sql.execution.arrow.maxBytesPerBatch"
    if docs.sparkSession.conf.get(bound, None) is None:
        docs.sparkSession.conf.set(bound, BATCH_BYTES)
    return docs
