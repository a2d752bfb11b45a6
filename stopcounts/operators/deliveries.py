"""Agency file deliveries: repeats, redeliveries and upserts.

Agencies deliver files, and deliver some again later with corrections.  A
*delivery* is one (dataset, file, loaded_at); the latest delivery of a file
replaces every earlier one, and rows loaded twice identically count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stopcounts import config
from stopcounts.functions.keys import hex_key, json_array

FILE_KEYS = ("dataset_name", "src_file")
BLOCK_LINES = 250_000  # lines of one file that are stored together


def latest_deliveries(df: DataFrame, file_keys=FILE_KEYS, loaded_col: str = "loaded_at") -> DataFrame:
    """One row per file with the ``loaded_at`` of its latest delivery.

    A map-side partial aggregate: the result has one row per file, whatever the
    size of the files.
    """
    return df.groupBy(*file_keys).agg(F.max(loaded_col).alias(loaded_col))


def current_rows(df: DataFrame, file_keys=FILE_KEYS, loaded_col: str = "loaded_at") -> DataFrame:
    """Distinct rows of each file's latest delivery.

    Superseded rows go first, by a semi-join with the stored table of latest
    deliveries, one row per file, so that they are never shuffled.  Daily rows are then
    dealt out by file and service date: equal rows meet, a large file spreads over many
    tasks, and the trips of a stop and day lie together for :func:`aggregate.sum_trips`.
    """
    latest = config.materialize(latest_deliveries(df, file_keys, loaded_col), df.sparkSession, "latest_deliveries")
    current = df.join(config.bounded_broadcast(latest), [*file_keys, loaded_col], "left_semi").select(*df.columns)
    if "service_date" in df.columns:
        current = current.repartition(*file_keys, "service_date")
    return current.distinct()


def file_key(dataset_name, src_file):
    """Partition-safe key of a (dataset, file) pair: ``f`` + 16 hex digits."""
    return F.concat(F.lit("f"), hex_key(json_array(dataset_name, src_file)))


def merge_deliveries(spark: SparkSession, target: str, batch: DataFrame, exists: bool, prepare=None) -> int:
    """Upsert a batch of deliveries into the stored table at ``target``.

    The table is partitioned by ``file_key``.  For every file in ``batch``,
    its latest delivery in the batch replaces the stored rows of that file when
    it is newer.  Lines of the delivery that is already stored are added to it,
    since a delivery may land in several parts; a line that is stored already,
    or an older delivery, changes nothing, so reapplying a batch is a no-op.
    Only the partitions of the batch's files are read, and only those of changed
    files are rewritten (dynamic partition overwrite).  ``prepare`` may transform the new rows (for example validate
    and clean them) as long as it keeps ``file_key``, ``loaded_at`` and
    ``src_line`` and every file keeps at least one row.  Returns the number of
    files changed.

    Rows are shuffled by blocks of lines of one file, so that a partition gets a file
    per block and not one from every task.
    """
    names = [*FILE_KEYS, "loaded_at"]
    line = ["file_key", "loaded_at", "src_line"]
    files = latest_deliveries(batch).dropna(subset=names).withColumn("file_key", file_key(*map(F.col, FILE_KEYS))).checkpoint()
    repeated = False
    if exists:
        keys = [r[0] for r in files.select("file_key").collect()]  # one short key for each file of the batch
        stored = spark.read.parquet(target).where(F.col("file_key").isin(keys))
        latest = stored.groupBy("file_key").agg(F.max("loaded_at").alias("stored_at"))
        files = files.join(latest, "file_key", "left").where(
            F.col("stored_at").isNull() | (F.col("loaded_at") >= F.col("stored_at"))).checkpoint()
        again = files.where(F.col("loaded_at") == F.col("stored_at")).select("file_key", "loaded_at")
        repeated = not again.isEmpty()
    if repeated:
        known = stored.select(*line).join(config.bounded_broadcast(again), ["file_key", "loaded_at"], "left_semi")
        arrived = batch.select(*names, "src_line").join(config.bounded_broadcast(files), names)
        changed = arrived.join(known, line, "left_anti").select("file_key").distinct()
        files = files.join(changed, "file_key", "left_semi").checkpoint()
    count = files.count()
    if count:
        rows = batch.join(config.bounded_broadcast(files.select(*names, "file_key")), names).select(*batch.columns, "file_key")
        if repeated:
            rows = rows.join(known, line, "left_anti").select(*batch.columns, "file_key")
        rows = rows.withColumn("_block", F.floor(F.col("src_line") / BLOCK_LINES)).repartition("file_key", "_block").distinct().drop("_block")
        out = prepare(rows) if prepare is not None else rows
        if repeated:
            same = stored.join(config.bounded_broadcast(files.select("file_key", "loaded_at")), ["file_key", "loaded_at"], "left_semi")
            out = out.unionByName(same.select(*out.columns))
        (
            out.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("file_key")
            .parquet(target)
        )
    return count


def late_deliveries(stop_day_counts: DataFrame, min_days_late: int = 45) -> DataFrame:
    """Deliveries that arrived more than ``min_days_late`` days after their month.

    For each delivery, the latest service date it holds; the delay runs from
    the last day of that date's month to the delivery date.  Superseded
    deliveries (a later delivery of the same file exists) are included and
    flagged.
    """
    deliveries = stop_day_counts.groupBy("dataset_name", "src_file", "loaded_at").agg(
        F.max("service_date").alias("last_service_date")
    )
    latest = latest_deliveries(stop_day_counts).withColumnRenamed("loaded_at", "latest_at")
    late = (
        deliveries.where(F.col("last_service_date").isNotNull())
        .withColumn("days_late", F.datediff(F.to_date("loaded_at"), F.last_day("last_service_date")).cast("int"))
        .where(F.col("days_late") > min_days_late)
    )
    return late.join(latest, list(FILE_KEYS), "left").select(
        "dataset_name", "src_file", "loaded_at", "last_service_date", "days_late",
        (F.col("loaded_at") < F.col("latest_at")).alias("superseded"),
    )
