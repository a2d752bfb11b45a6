"""Preference pairs as training text: one prompt, two completions, and which parts to learn from.

Everything is a DataFrame operation on the turns of each pair.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CLOSE = "<|end|>\n"


def _common_turns(chosen: Column, rejected: Column) -> Column:
    """How many first turns both sides share, role and text alike; two nulls are equal."""
    pairs = F.arrays_zip(chosen.alias("c"), rejected.alias("r"))
    same = F.transform(pairs, lambda p: p["c"].eqNullSafe(p["r"]))
    differs = F.array_position(F.transform(same, lambda s: s.cast("int")), F.lit(0))
    return F.when(differs > 0, differs - 1).otherwise(F.size(same)).cast("int")


def _rendered(turns: Column) -> Column:
    """Turns as segments; what an assistant says, with its end mark, is learnt, everything else is masked."""
    return F.flatten(F.transform(turns, lambda t: F.array(
        F.struct(F.concat(F.lit("<|"), F.coalesce(t["role"], F.lit("")), F.lit("|>\n")).alias("text"), F.lit(False).alias("learnt")),
        F.struct(F.concat(F.coalesce(t["text"], F.lit("")), F.lit("\n" + CLOSE)).alias("text"),
                 F.coalesce(t["role"] == "assistant", F.lit(False)).alias("learnt")))))


def _text(segments: Column) -> Column:
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def _learnt_spans(segments: Column) -> Column:
    """(start, end) characters of the learnt segments, end exclusive."""
    placed = F.aggregate(
        segments, F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans")),
        lambda a, s: F.struct(
            (a["at"] + F.char_length(s["text"])).alias("at"),
            F.when(s["learnt"], F.concat(a["spans"], F.array(F.struct(a["at"].alias("start"), (a["at"] + F.char_length(s["text"])).alias("end")))))
            .otherwise(a["spans"]).alias("spans")))
    return placed["spans"]


def format_preferences(pairs: DataFrame) -> DataFrame:
    """Per pair: the shared ``prompt`` and the two completions, each with the spans to learn from.

    ``pairs`` has ``pair_id`` and the turn lists ``chosen`` and ``rejected`` of
    (role, text).  The longest common run of first turns is the prompt, which is
    never learnt.  A missing list counts as empty; equal lists leave two empty
    completions (``differs`` is false).
    """
    empty = F.array().cast(pairs.schema["chosen"].dataType)
    sides = pairs.select("pair_id", F.coalesce("chosen", empty).alias("chosen"), F.coalesce("rejected", empty).alias("rejected"))
    cut = sides.withColumn("shared", _common_turns(F.col("chosen"), F.col("rejected")))
    parts = cut.select("pair_id", "shared", _rendered(F.slice("chosen", F.lit(1), F.col("shared"))).alias("prompt"), *[
        _rendered(F.slice(side, F.col("shared") + 1, F.greatest(F.size(side), F.lit(1)))).alias(side) for side in ("chosen", "rejected")])
    return parts.select(
        "pair_id", F.col("shared").alias("prompt_turns"), _text(F.col("prompt")).alias("prompt"),
        *[c for side in ("chosen", "rejected") for c in (_text(F.col(side)).alias(side), _learnt_spans(F.col(side)).alias(f"{side}_learnt"))],
        (F.size("chosen") + F.size("rejected") > 0).alias("differs"))
