"""Removal of long passages that occur more than once in a corpus.

A byte goes when a string of ``length`` bytes that covers it also starts
anywhere else, in the same text or another.  To find such strings, suffixes are
indexed by a fingerprint of their first ``length`` bytes: whether two suffixes
agree that far is all that matters, and arrays sorted by fingerprint can be
merged without the text.  The index is a family of levels.  A new batch is
sorted, scanned against every level for equal entries and becomes a level
itself; two levels of about equal size merge into one, so that there are never
more than a logarithmic number of them.

Most suffixes never reach the index.  Each string of ``length`` bytes has one
anchor, its 200-byte part with the smallest hash, which equal strings share:

1. Neighbouring strings with the same anchor form a block.  An anchor found
   once in the corpus rules out its whole block.
2. A block found twice as a whole settles all its strings.
3. Only the other blocks of repeated anchors are indexed string by string, one
   copy of each.  They are dealt out by anchor and by the string's distance
   from it, so that a common passage spreads over many tasks.
"""

from __future__ import annotations

import hashlib
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stopcounts.llm.hashing import BYTE_CODES, INVERSE_BASE, U64, mix, powers
from stopcounts.llm.storage import in_small_batches, staged

LENGTH = 400
ANCHOR_BYTES = 200
CHUNK = 1 << 20  # bytes of a text looked at in one go
_PLACE_BITS = U64(21)  # enough for a place in a chunk
_SLOT_BITS = 4


def _sums(raw: np.ndarray) -> np.ndarray:
    """Running sums from which the hash of any part of ``raw`` follows."""
    return np.concatenate([np.zeros(1, dtype=U64), np.cumsum(BYTE_CODES[raw] * powers(len(raw)), dtype=U64)])


def _hashes(sums: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of the parts from ``begin`` to ``end``, the same wherever a part stands."""
    return mix((sums[end] - sums[begin]) * powers(len(sums), INVERSE_BASE)[begin] + (end - begin).astype(U64))


def _least_in_windows(values: np.ndarray, width: int) -> np.ndarray:
    """The least value of every run of ``width`` values."""
    padded = np.full(-(-len(values) // width) * width, np.iinfo(U64).max, dtype=U64)
    padded[:len(values)] = values
    rows = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(rows, axis=1).ravel()
    behind = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    count = len(values) - width + 1
    return np.minimum(behind[:count], ahead[width - 1:width - 1 + count])


def blocks(raw: np.ndarray, length: int, anchor: int) -> tuple[np.ndarray, ...]:
    """(first start, last start, anchor place, anchor hash, block hash) for runs of strings with one anchor."""
    sums = _sums(raw)
    at = np.arange(len(raw) - anchor + 1)
    grams = _hashes(sums, at, at + anchor)
    ranked = (grams >> _PLACE_BITS << _PLACE_BITS) | at.astype(U64)
    places = (_least_in_windows(ranked, length - anchor + 1) & ((U64(1) << _PLACE_BITS) - U64(1))).astype(np.int64)
    low = np.flatnonzero(np.concatenate([[True], places[1:] != places[:-1]]))
    high = np.append(low[1:], len(places)) - 1
    return low, high, places[low], grams[places[low]], _hashes(sums, low, high + length)


def _chunks(text: str | None, length: int):
    """(place, bytes) of overlapping parts; every string of ``length`` bytes starts in exactly one."""
    raw = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), dtype=np.uint8)
    for begin in range(0, len(raw) - length + 1, CHUNK):
        yield begin, raw[begin:begin + CHUNK + length - 1]


BLOCKS = ("key", "low", "high", "place", "anchor", "block")


def _list_blocks(batches, length: int, anchor: int):
    for batch in batches:
        parts = []
        for key, text in zip(batch.column("key").to_pylist(), batch.column("text").to_pylist()):
            for begin, raw in _chunks(text, length):
                low, high, place, gram, whole = blocks(raw, length, anchor)
                parts.append((np.full(len(low), key), low + begin, high + begin, place + begin, gram.view(np.int64), whole.view(np.int64)))
        if parts:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*parts)], names=list(BLOCKS))


def _strings(batches, length: int):
    """Fingerprints of the strings of the wanted blocks, in runs of near distance from the anchor."""
    for batch in batches:
        for key, text, wanted in zip(*(batch.column(c).to_pylist() for c in ("key", "text", "wanted"))):
            low, high, place, gram = (np.array([w[c] for w in wanted], dtype=np.int64) for c in ("low", "high", "place", "anchor"))
            for begin, raw in _chunks(text, length):
                here = (low >= begin) & (low < begin + CHUNK)
                if not here.any():
                    continue
                counts = (high - low + 1)[here]
                owner = np.repeat(np.flatnonzero(here), counts)
                start = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts) + low[owner]
                slot = (place[owner] - start) >> _SLOT_BITS
                new = np.flatnonzero(np.concatenate([[True], (owner[1:] != owner[:-1]) | (slot[1:] != slot[:-1])]))
                prints = _hashes(_sums(raw), start - begin, start - begin + length).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(new), key)), pa.array(gram[owner[new]]), pa.array(slot[new]), pa.array(start[new]),
                     pa.ListArray.from_arrays(pa.array(np.append(new, len(start)), pa.int32()), pa.array(prints))],
                    names=["key", "anchor", "slot", "start", "prints"])


class SuffixLevels:
    """A family of sorted suffix arrays that grows by batches."""

    def __init__(self):
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []  # fingerprints in order, and the suffixes' numbers
        self.repeated = np.zeros(1024, dtype=bool)
        self.size = 0

    def add(self, prints: np.ndarray) -> None:
        """Index a batch of suffixes; mark those, new or old, that agree with another."""
        numbers = np.arange(self.size, self.size + len(prints))
        self.size += len(prints)
        if self.size > len(self.repeated):
            self.repeated = np.concatenate([self.repeated, np.zeros(self.size, dtype=bool)])
        order = np.argsort(prints, kind="stable")
        prints, numbers = prints[order], numbers[order]
        equal = prints[1:] == prints[:-1]
        self.repeated[numbers[1:][equal]] = self.repeated[numbers[:-1][equal]] = True
        for known, holders in self.levels:
            at = np.minimum(np.searchsorted(known, prints), len(known) - 1)
            match = known[at] == prints
            self.repeated[numbers[match]] = self.repeated[holders[at[match]]] = True
        first = np.concatenate([[True], ~equal])[:len(prints)]
        self._push(prints[first], numbers[first])

    def _push(self, prints: np.ndarray, numbers: np.ndarray) -> None:
        while self.levels and len(self.levels[-1][0]) < 2 * len(prints):
            known, holders = self.levels.pop()
            at = np.searchsorted(known, prints)
            prints, numbers = np.insert(known, at, prints), np.insert(holders, at, numbers)
        if len(prints):
            self.levels.append((prints, numbers))


def _find_repeats(batches):
    """(key, low, high): runs of starts whose strings agree with another of this task."""
    index, keys, starts, sizes = SuffixLevels(), [], [], []
    for batch in batches:
        prints = batch.column("prints")
        index.add(prints.flatten().to_numpy())
        keys.append(batch.column("key").to_numpy())
        starts.append(batch.column("start").to_numpy())
        sizes.append(prints.value_lengths().to_numpy())
    if not keys:
        return
    key, start, size = map(np.concatenate, (keys, starts, sizes))
    found = np.flatnonzero(index.repeated[:index.size])
    row = np.repeat(np.arange(len(size)), size)[found]
    place = found - (np.cumsum(size) - size)[row] + start[row]
    new = np.concatenate([[True], (row[1:] != row[:-1]) | (place[1:] != place[:-1] + 1)])[:len(row)]
    low = np.flatnonzero(new)
    high = np.append(low[1:], len(row))[:len(low)] - 1
    yield pa.RecordBatch.from_arrays([pa.array(key[row[low]]), pa.array(place[low]), pa.array(place[high])], names=["key", "low", "high"])


def _keep_rest(batches, length: int):
    """Cut the found strings out of every text."""
    for batch in batches:
        rows = []
        for key, text, found in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "found"))):
            raw, kept, at, spans, removed = (text or "").encode("utf-8", "surrogatepass"), [], 0, 0, 0
            begin = end = -1
            for low, high in [*sorted((f["low"], f["high"] + length) for f in found or []), (len(raw), len(raw))]:
                if low > end or low == len(raw):  # the run before it is complete
                    if begin >= 0:
                        kept.append(raw[at:begin])
                        at, spans, removed = end, spans + 1, removed + end - begin
                    begin, end = low, high
                else:
                    end = max(end, high)
            kept.append(raw[at:])
            rows.append((key, len(raw), removed, spans, b"".join(kept)))
        yield pa.RecordBatch.from_arrays(
            [pa.array(column, kind) for column, kind in zip(zip(*rows), (batch.schema.field("doc_id").type, *[pa.int64()] * 3, pa.binary()))]
            if rows else [pa.array([], t) for t in (batch.schema.field("doc_id").type, *[pa.int64()] * 3, pa.binary())],
            names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def _by_text(docs: DataFrame, rows: DataFrame, name: str, how: str) -> DataFrame:
    """Join each text with its ``rows`` as one list."""
    held = rows.groupBy("key").agg(F.collect_list(F.struct(*[c for c in rows.columns if c != "key"])).alias(name))
    return in_small_batches(docs.join(held, "key", how))


def remove_repeats(docs: DataFrame, length: int = LENGTH, anchor: int = ANCHOR_BYTES) -> DataFrame:
    """Per document: ``n_bytes``, ``n_removed``, ``n_spans`` (runs cut out) and ``kept``, the UTF-8 bytes left.

    All repeats are judged on the input: every copy of a repeated string goes.
    A null text is empty; repeated rows are copies of each other.
    """
    docs = in_small_batches(docs).select("doc_id", "text").withColumn("key", F.xxhash64("doc_id", "text"))
    found = staged(docs.select("key", "text").mapInArrow(
        partial(_list_blocks, length=length, anchor=anchor), ", ".join(f"{c} long" for c in BLOCKS)), "text-blocks")
    # Stored before the join, so that Spark can split the blocks of a very common anchor over tasks.
    shared = staged(found.groupBy("anchor").agg(F.count("*").alias("blocks")).where("blocks > 1").select("anchor"), "shared-anchors")
    found = staged(found.join(shared, "anchor"), "blocks-of-shared-anchors")  # most blocks end here
    counted = staged(found.groupBy("anchor", "block").agg(
        F.count("*").alias("times"), F.min(F.struct("key", "low", "high", "place")).alias("one")), "distinct-blocks")
    twice = found.join(counted.where("times > 1").select("anchor", "block"), ["anchor", "block"]).select("key", "low", "high")
    several = counted.groupBy("anchor").agg(F.count("*").alias("kinds")).where("kinds > 1").select("anchor")
    wanted = staged(counted.join(several, "anchor").select("one.*", "anchor"), "partly-repeated-blocks")
    strings = _by_text(docs.select("key", "text"), wanted, "wanted", "inner").mapInArrow(
        partial(_strings, length=length), "key long, anchor long, slot long, start long, prints array<long>")
    partly = strings.repartition("anchor", "slot").mapInArrow(_find_repeats, "key long, low long, high long")
    repeats = staged(twice.union(partly), "repeats")
    return _by_text(docs, repeats, "found", "left").select("doc_id", "text", "found").mapInArrow(
        partial(_keep_rest, length=length), f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_bytes long, n_removed long, n_spans long, kept binary")


def text_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each text of the whole ``documents`` table, as lengths and a digest."""
    cut = remove_repeats(spark.read.parquet(f"{folder}/documents.parquet"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
