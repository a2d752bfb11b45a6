"""Find documents that hold passages of benchmark texts.

Benchmark texts are cut into windows of 13 words (a shorter text is one
window).  A hash of every window of every document is looked up in the set of
benchmark windows; the few hits are then compared word by word, so that a hash
collision never counts.  Everything runs as DataFrame operations.
"""

from __future__ import annotations

import string
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stopcounts.llm.runs import let, run_hashes
from stopcounts.llm.storage import small_or_shuffled, staged

WINDOW_WORDS = 13
HIT_SHARE = 5  # per cent of a document's words that make it contaminated
BENCHMARK_WINDOWS = 300_000  # broadcast up to here (some 100 MB); beyond it the lookup is a shuffled join

# Everything in ASCII but digits and lower-case letters separates words.
GAPS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text: Column) -> Column:
    """Words of a text with A-Z in lower case; null has none."""
    lowered = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.array_remove(F.split(lowered, GAPS), "")


def benchmark_windows(benchmark: DataFrame, width: int = WINDOW_WORDS) -> DataFrame:
    """``hash``, ``width``, ``window`` (words) and the ``items`` that hold it, one row per distinct window."""
    items = benchmark.select("item_id", words(F.col("text")).alias("words")).where(F.size("words") > 0)
    items = items.withColumn("width", F.least(F.size("words"), F.lit(width)))
    windows = F.transform(F.sequence(F.lit(1), F.size("words") - F.col("width") + 1), lambda k: F.slice("words", k, F.col("width")))
    return items.select("item_id", "width", F.explode(windows).alias("window")).groupBy("width", "window").agg(
        F.collect_set(F.col("item_id").cast("string")).alias("items"))


def _hashed(source: str, width: int) -> Column:
    """Hashes of all runs of ``width`` words of the column ``source``."""
    return run_hashes(F.transform(source, lambda w: F.xxhash64(w)), width)


def _candidates(docs: DataFrame, windows: DataFrame, widths: list[int]) -> DataFrame:
    """Per text (by ``key``): the benchmark windows whose hash occurs in it, with the place of the first word."""
    found = []
    for width in widths:
        wanted = windows.where(F.col("width") == width).withColumn("hash", F.get(_hashed("window", width), F.lit(0)))
        listed = docs.select("key", F.posexplode(_hashed("words", width)).alias("place", "hash"))
        found.append(listed.join(small_or_shuffled(wanted, BENCHMARK_WINDOWS), "hash").select("key", "place", "width", "window", "items"))
    return reduce(DataFrame.union, found).groupBy("key").agg(F.collect_set(F.struct("place", "width", "window", "items")).alias("found"))


def contamination(docs: DataFrame, benchmark: DataFrame, width: int = WINDOW_WORDS, share: int = HIT_SHARE) -> DataFrame:
    """``docs`` with ``n_words``, ``n_hit`` (words inside a benchmark window), ``items`` (sorted ids as text) and ``contaminated``.

    Every row of ``docs`` stays, repeated ones too.  A document is contaminated
    when at least ``share`` per cent of its words, and at least one, are hit.
    An empty benchmark hits nothing.  Columns of ``docs`` that have the name of a
    result are replaced.
    """
    columns = [c for c in docs.columns if c.lower() not in ("n_words", "n_hit", "items", "contaminated")]
    windows = staged(benchmark_windows(benchmark, width), "benchmark-windows")
    widths = sorted(r["width"] for r in windows.select("width").distinct().collect())  # at most `width` values
    read = docs.select(F.struct(*columns).alias("doc"), F.xxhash64("doc_id", "text").alias("key"), words(F.col("text")).alias("words"))
    if widths:
        candidates = staged(_candidates(read.select("key", "words"), windows, widths), "benchmark-hits")
        read = read.join(small_or_shuffled(candidates, 20_000), "key", "left")
    else:
        read = read.withColumn("found", F.lit(None).cast("array<struct<place:int,width:int,window:array<string>,items:array<string>>>"))
    real = F.array_sort(let(F.col("words"), lambda own: F.filter(
        "found", lambda h: F.transform(h["window"], lambda _, k: F.get(own, h["place"] + k)) == h["window"])))
    hits = read.select("doc", F.size("words").cast("long").alias("n_words"), F.coalesce(real, F.array()).alias("hits"))
    covered = F.aggregate(
        "hits", F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")),
        lambda a, h: F.struct(F.greatest(a["end"], h["place"] + h["width"]).alias("end"),
                              (a["n"] + F.greatest(F.lit(0), h["place"] + h["width"] - F.greatest(a["end"], h["place"]))).alias("n")),
        lambda a: a["n"].cast("long"))
    items = F.array_sort(F.array_distinct(F.flatten(F.transform("hits", lambda h: h["items"]))))
    result = hits.select("doc.*", "n_words", covered.alias("n_hit"), items.alias("items"))
    return result.withColumn("contaminated", (F.col("n_hit") > 0) & (100 * F.col("n_hit") >= share * F.col("n_words")))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs``, columns unchanged, that are not contaminated."""
    others = [c for c in docs.columns if c not in ("doc_id", "text")]
    checked = contamination(docs.select("doc_id", "text", F.struct(F.lit(0), *others).alias("rest")), benchmark)
    return checked.where(~F.col("contaminated")).select(*[F.col("rest")[c].alias(c) if c in others else c for c in docs.columns])


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Check the whole ``documents`` table against ``benchmark``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return contamination(docs, spark.read.parquet(f"{folder}/benchmark.parquet")).select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")
