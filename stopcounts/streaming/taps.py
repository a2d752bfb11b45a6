"""Daily tap counts kept current from a stream of fare transactions.

Taps arrive as files in a landing folder, in any order and with
retransmissions, however late.  Of all copies of a tap the earliest receipt
counts.  Two tables hold the progress, each with one partition per micro-batch:

* ``taps``: the earliest copy of every tap in the batch;
* ``changes``: by how much the batch changes each daily count.  A tap seen first
  adds one; an earlier copy of a known tap moves its count to that copy's stop
  and day.

A daily count is the sum of its changes.  A batch replayed after a restart
replaces its own partitions, so nothing is lost or counted twice, and no state
grows in executor memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stopcounts.functions.text import trim_space
from stopcounts.operators.aggregate import daily_tap_counts

FARE_TAP_SCHEMA = (
    "tap_id bigint, dataset_name string, tapped_at timestamp_ntz, received_at timestamp_ntz, "
    "stop_id string, route_id string, direction string, stop_lat double, stop_lon double, "
    "fare_product string, device_id string"
)
# Order in which copies of one tap are preferred: earliest receipt first.
COPY = ("received_at", "dataset_id", "tapped_at", "stop_id")
TAPS_SCHEMA = ("tap_id bigint, copy struct<received_at: timestamp_ntz, dataset_id: string, tapped_at: timestamp_ntz, "
               "stop_id: string>, batch bigint")
CHANGES_SCHEMA = "dataset_id string, stop_id string, service_date date, change bigint, batch bigint"


def earliest_copies(taps: DataFrame) -> DataFrame:
    """One row per tap with its preferred ``copy``."""
    return taps.groupBy("tap_id").agg(F.min("copy").alias("copy"))


def count_changes(arrived: DataFrame, known: DataFrame) -> DataFrame:
    """Changes of the daily counts when ``arrived`` copies meet the ``known`` ones of the same taps."""
    both = arrived.join(known.withColumnRenamed("copy", "old"), "tap_id", "left").where(
        F.col("old").isNull() | (F.col("copy") < F.col("old")))
    moves = both.select(F.explode(F.array(
        F.struct(F.col("copy").alias("tap"), F.lit(1).alias("change")),
        F.struct(F.col("old").alias("tap"), F.lit(-1).alias("change")))).alias("_m")).select("_m.tap.*", "_m.change")
    return (
        moves.withColumn("stop_id", F.nullif(trim_space(F.col("stop_id")), F.lit("")))
        .where(F.col("stop_id").isNotNull())
        .groupBy("dataset_id", "stop_id", F.to_date("tapped_at").alias("service_date"))
        .agg(F.sum("change").alias("change"))
        .where(F.col("change") != 0)
    )


def _store_batch(table: str, registry: DataFrame):
    def store(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        taps = batch.join(registry.select("dataset_name", "dataset_id"), "dataset_name")
        own = f"{table}/taps/batch={batch_id}"
        earliest_copies(taps.select("tap_id", F.struct(*COPY).alias("copy"))).write.mode("overwrite").parquet(own)
        stored = spark.read.schema(TAPS_SCHEMA).parquet(f"{table}/taps")
        arrived = stored.where(F.col("batch") == batch_id).select("tap_id", "copy")
        first, last = arrived.agg(F.min("tap_id"), F.max("tap_id")).first()
        # The range lets Parquet statistics skip files without any of these taps.
        earlier = stored.where((F.col("batch") < batch_id) & F.col("tap_id").between(first, last))
        known = earliest_copies(earlier.join(arrived.select("tap_id"), "tap_id", "left_semi"))
        count_changes(arrived, known).write.mode("overwrite").parquet(f"{table}/changes/batch={batch_id}")

    return store


def start_tap_counts(spark: SparkSession, landing: str, table: str, checkpoint: str, registry: DataFrame,
                     files_per_trigger: int = 1, available_now: bool = True) -> StreamingQuery:
    """Start the stream from ``landing`` into the tables under ``table``, which belong to ``checkpoint``."""
    taps = spark.readStream.schema(FARE_TAP_SCHEMA).option("maxFilesPerTrigger", files_per_trigger).option(
        "recursiveFileLookup", "true"
    ).parquet(landing)
    writer = taps.writeStream.foreachBatch(_store_batch(table, registry)).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_daily_table(spark: SparkSession, table: str, holidays: DataFrame) -> DataFrame:
    """The daily counts as of the last finished batch."""
    changes = spark.read.schema(CHANGES_SCHEMA).parquet(f"{table}/changes")
    counts = changes.groupBy("dataset_id", "stop_id", "service_date").agg(F.sum("change").cast("double").alias("ridership"))
    return daily_tap_counts(counts.where(F.col("ridership") > 0), holidays)
