"""Text quality by weak supervision: rules vote, and their agreement says whom to trust.

Each rule calls a text good (1), bad (-1) or abstains (0).  Expectation
maximisation over the counts of vote patterns estimates how often each rule is
right, without labels; a text's quality is then the chance that it is good,
given all its votes.  A single failing rule does not reject a text.  All steps
are DataFrame operations; the patterns are few, whatever the corpus holds.
"""

from __future__ import annotations

from math import log

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stopcounts.llm.runs import let, run_hashes
from stopcounts.llm.storage import staged

LEAST_WORDS = 20
REPEAT_WORDS = 8
MOST_REPEATED = 30  # per cent of the words
GOOD_SHARE = 0.8  # start of the estimate
START = {1: (0.95, 0.5), -1: (0.05, 0.5)}  # how often a voting rule says so of good and of bad texts
ROUNDS = 12
SPACE = r"[\x20\x09-\x0D]+"


def measures(docs: DataFrame) -> DataFrame:
    """``doc_id`` and what the rules look at, for every row; a null text has no words."""
    text = F.coalesce("text", F.lit(""))
    cut = docs.select("doc_id", text.alias("text"), F.array_remove(F.split(text, SPACE), "").alias("words"),
                      F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("lines"))
    counted = cut.select(
        "doc_id", F.size("words").cast("long").alias("n_words"), F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.regexp_count("text", F.lit(r"[^\p{L}\p{N}\s]")).cast("long").alias("n_marks"),
        F.regexp_count("text", F.lit("[A-Z!]")).cast("long").alias("n_loud"),
        F.size("lines").cast("long").alias("n_lines"), (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.size(F.array_distinct("words")).cast("long").alias("n_distinct"), run_hashes(F.transform("words", lambda w: F.xxhash64(w)), REPEAT_WORDS).alias("runs"))
    # Sorted with their places, equal runs (told apart by 64-bit hash) stand side by side.
    placed = F.sort_array(F.transform("runs", lambda run, k: F.struct(run.alias("run"), k.alias("k"))))
    twice = let(placed, lambda all_: F.filter(all_, lambda p, k: F.coalesce(
        (p["run"] == F.get(all_, k - 1)["run"]) | (p["run"] == F.get(all_, k + 1)["run"]), F.lit(False))))
    repeated = F.size(F.array_distinct("runs")) < F.size("runs")
    runs = counted.withColumn("twice", F.when(repeated, F.sort_array(F.transform(twice, lambda p: p["k"]))))
    covered = F.aggregate(
        "twice", F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")),
        lambda a, k: F.struct((k + REPEAT_WORDS).alias("end"), (a["n"] + k + REPEAT_WORDS - F.greatest(a["end"], k)).alias("n")),
        lambda a: a["n"].cast("long"))
    return runs.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0).cast("long"))).drop("runs", "twice")


def _vote(bad: Column, good: Column) -> Column:
    return F.when(bad, -1).when(good, 1).otherwise(0)


def votes() -> dict[str, Column]:
    """Each rule's vote on a row of :func:`measures`."""
    words, chars, lines = (F.greatest(F.col(c), F.lit(1)) for c in ("n_words", "word_chars", "n_lines"))
    length = F.col("word_chars") / words
    return {
        "length": _vote(F.col("n_words") < 2 * LEAST_WORDS, F.col("n_words") >= 5 * LEAST_WORDS),
        "word_length": _vote((length < 2.5) | (length > 12), length.between(3.5, 9)),
        "symbols": _vote(F.col("n_symbols") > 0.03 * chars, F.col("n_symbols") < 0.002 * chars),
        "marks": _vote(F.col("n_marks") > 0.15 * chars, F.col("n_marks") < 0.08 * chars),
        "loud": _vote(F.col("n_loud") > 0.3 * chars, F.col("n_loud") < 0.08 * chars),
        "lines": _vote(F.col("n_dup_lines") > 0.2 * lines, (F.col("n_dup_lines") == 0) & (F.col("n_lines") > 2)),
        "repeats": _vote(F.col("n_repeat_words") > 0.15 * words, F.col("n_repeat_words") == 0),
        "variety": _vote(F.col("n_distinct") < 0.2 * words, F.col("n_distinct") > 0.35 * words),
    }


def _chance(share: float, rates: dict[str, dict[int, tuple[float, float]]]) -> Column:
    """Chance that a row with these votes is good."""
    odds = F.lit(log(share / (1 - share)))
    for name, rate in rates.items():
        weight = {vote: log(good / bad) for vote, (good, bad) in rate.items()}
        odds = odds + F.when(F.col(name) > 0, weight[1]).when(F.col(name) < 0, weight[-1]).otherwise(0.0)
    return 1 / (1 + F.exp(-odds))


def estimate(patterns: DataFrame, names: list[str], rounds: int = ROUNDS) -> tuple[float, dict[str, dict[int, tuple[float, float]]]]:
    """Share of good texts, and how often each rule votes 1 and -1 on good and on bad ones.

    ``patterns`` has the rules' votes and the ``times`` they occur.  Abstaining
    says nothing.  A rule never counts as worse than chance, and no rate goes
    below 0.01.  Without rows the starting values stay.
    """
    share, rates = GOOD_SHARE, {name: dict(START) for name in names}
    for _ in range(rounds):
        weighed = patterns.withColumn("good", F.col("times") * _chance(share, rates)).withColumn("bad", F.col("times") - F.col("good"))
        sums = weighed.agg(F.sum("good").alias("good"), F.sum("bad").alias("bad"), *[
            F.sum(F.when(F.col(name) == vote, F.col(kind)).otherwise(0)).alias(f"{name} {vote} {kind}")
            for name in names for vote in (1, -1) for kind in ("good", "bad")]).first()
        if sums["good"] is None:
            break
        share = min(0.98, max(0.02, sums["good"] / (sums["good"] + sums["bad"])))
        for name in names:
            right, false = ((sums[f"{name} -1 {kind}"] + 1) / (sums[f"{name} -1 {kind}"] + sums[f"{name} 1 {kind}"] + 2) for kind in ("bad", "good"))
            false = min(0.98, max(0.01, false))
            right = min(0.99, max(false, right))
            rates[name] = {1: (1 - false, 1 - right), -1: (false, right)}
    return share, rates


def judge(docs: DataFrame) -> DataFrame:
    """The measures and votes of every row with ``quality`` (chance to be good), ``base_failed`` and ``kept``."""
    rules = votes()
    names = list(rules)
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    voted = staged(measures(docs).withColumns(rules).withColumn("base_failed", failed), "quality-votes")
    # What the base rule rejects is settled and would only teach the estimate to find more of its kind.
    patterns = staged(voted.where(~F.col("base_failed")).groupBy(*names).agg(F.count("*").alias("times")).coalesce(1), "vote-patterns")
    share, rates = estimate(patterns, names)
    return voted.withColumn("quality", _chance(share, rates)).withColumn(
        "kept", ~F.col("base_failed") & (F.col("quality") >= 0.5))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Judge the whole ``documents`` table."""
    return judge(spark.read.parquet(f"{folder}/documents.parquet")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "quality")
