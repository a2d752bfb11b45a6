"""Packing of tokenised documents into sequences of one length.

All that packing needs to know is how many pieces there are of each length, a
table of at most ``size`` rows.  A non-negative least-squares fit says how often
to use each pattern of up to three lengths that fill a sequence exactly; the
counts are rounded down, and the pieces left over go to the tightest sequence
with room.  The plan numbers the pieces of a length, so each piece finds its
sequence and offset from its own number, without any further exchange.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stopcounts.llm.storage import in_small_batches, staged
from stopcounts.llm.tokens import encoder, tokenizer_file

SEQUENCE_TOKENS = 1024
END_ID = 2
FIT_ROUNDS = 300

PIECES = "doc_id long, piece int, start long, length int, ids binary, ids_crc32 long, task int, number long"


def exact_patterns(size: int) -> np.ndarray:
    """All (a >= b >= c >= 0) with a + b + c = ``size`` and a > 0: what one, two or three pieces can fill."""
    a, b = np.meshgrid(np.arange(size + 1), np.arange(size + 1), indexing="ij")
    c = size - a - b
    good = (a >= b) & (b >= c) & (c >= 0)
    return np.stack([a[good], b[good], c[good]], axis=1)


def fit_patterns(counts: np.ndarray, patterns: np.ndarray, rounds: int = FIT_ROUNDS) -> np.ndarray:
    """How often to use each pattern: non-negative least squares against the length counts.

    Multiplicative steps keep every value at zero or above and never raise the error.
    """
    wanted = counts.astype(float)
    wanted[0] = 0
    used = patterns > 0
    target = (wanted[patterns] * used).sum(axis=1)
    x = np.where(target > 0, wanted[patterns].min(axis=1, where=used, initial=np.inf), 0.0)
    x /= max(1.0, np.bincount(patterns[used], np.repeat(x, used.sum(axis=1)), len(counts)).sum() / max(1.0, wanted.sum()))
    for _ in range(rounds):
        made = np.bincount(patterns.ravel(), np.repeat(x, 3), len(counts))
        made[0] = 0
        x *= target / np.maximum((made[patterns] * used).sum(axis=1), 1e-9)
    return x


def _rounded_down(x: np.ndarray, counts: np.ndarray, patterns: np.ndarray) -> tuple[dict[tuple, int], np.ndarray]:
    """Whole counts of at most ``x`` that use no piece twice, and the pieces left.

    Rounding up would fill a few more sequences, but with pieces that the rest then lacks.
    """
    left, plan = counts.astype(np.int64).copy(), defaultdict(int)
    for k in np.flatnonzero(x >= 1):
        lengths, need = np.unique(patterns[k][patterns[k] > 0], return_counts=True)
        times = min(int(x[k]), int((left[lengths] // need).min()))
        if times:
            left[lengths] -= times * need
            plan[tuple(int(v) for v in patterns[k] if v)] += times
    return plan, left


def _best_fit(left: np.ndarray, size: int, plan: dict[tuple, int]) -> None:
    """Put the pieces left over, longest first, where the least room remains."""
    room: dict[int, dict[tuple, int]] = defaultdict(dict)
    for length in range(size, 0, -1):
        count = int(left[length])
        while count:
            free = next((r for r in range(length, size + 1) if room.get(r)), None)
            if free is None:
                each = size // length
                groups = [((length,) * each, count // each), ((length,) * (count % each), 1)]
                count = 0
            else:
                held, times = room[free].popitem()
                each = min(free // length, count)
                full = min(times, count // each)
                groups = [(held + (length,) * each, full), (held, times - full)]
                count -= full * each
            for held, times in groups:
                if held and times:
                    rest = room[size - sum(held)]
                    rest[held] = rest.get(held, 0) + times
    for groups in room.values():
        for held, times in groups.items():
            plan[held] = plan.get(held, 0) + times


def packing_plan(counts: np.ndarray, size: int) -> dict[str, np.ndarray]:
    """For each length, which numbers of pieces go to which sequences at which offset.

    Row k says: the pieces of length ``length[k]`` numbered from ``first[k]`` on go
    to the sequences from ``sequence[k]`` on, one each, at ``offset[k]``.  Rows are
    sorted by length and number.  The plan's size depends on the number of
    lengths, not of pieces.
    """
    patterns = exact_patterns(size)
    plan, left = _rounded_down(fit_patterns(counts, patterns), counts, patterns)
    _best_fit(left, size, plan)
    rows, used, sequence = [], np.zeros(size + 1, dtype=np.int64), 0
    for held, times in plan.items():
        offset = 0
        for length in held:
            rows.append((length, int(used[length]), sequence, offset))
            used[length] += times
            offset += length
        sequence += times
    table = np.array(sorted(rows), dtype=np.int64).reshape(-1, 4)
    return dict(zip(("length", "first", "sequence", "offset"), table.T))


def _cut(batches, tokenizer: str, end_id: int, size: int):
    """Pieces of every text, numbered within the task and length."""
    encode, end = encoder(tokenizer).encode, np.array([end_id], dtype="<u4").tobytes()
    task, numbers = TaskContext.get().partitionId(), np.zeros(size + 1, dtype=np.int64)
    fields = [(x.split()[0], {"long": pa.int64(), "int": pa.int32(), "binary": pa.binary()}[x.split()[1]]) for x in PIECES.split(", ")]
    for batch in batches:
        rows, held = [], 0
        for key, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
            ids = encode(text) + end
            total = len(ids) // 4
            first = total % size or size
            start = 0
            for piece, stop in enumerate(range(first, total + 1, size)):
                part, length = ids[4 * start:4 * stop], stop - start
                rows.append((key, piece, start, length, part, zlib.crc32(part), task, int(numbers[length])))
                numbers[length] += 1
                start = stop
            held += len(ids)
            if held > 2_000_000:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, (_, t) in zip(zip(*rows), fields)], names=[n for n, _ in fields])
                rows, held = [], 0
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, (_, t) in zip(zip(*rows), fields)], names=[n for n, _ in fields])


def _place(batches, plan: dict[str, np.ndarray]):
    """Look up each piece's sequence and offset in the plan."""
    span = int(plan["first"].max(initial=0)) + 1
    begins = plan["length"].astype(object) * span + plan["first"] if span > 2**50 else plan["length"] * span + plan["first"]
    for batch in batches:
        length = batch.column("length").to_numpy().astype(np.int64)
        number = batch.column("number").to_numpy() + batch.column("before").to_numpy()
        row = np.searchsorted(begins, length * span + np.minimum(number, span - 1), side="right") - 1
        columns = {n: batch.column(n) for n in batch.schema.names if n not in ("number", "before", "task")}
        columns["sequence_id"] = pa.array(plan["sequence"][row] + number - plan["first"][row])
        columns["offset"] = pa.array(plan["offset"][row])
        yield pa.RecordBatch.from_pydict(columns)


def cut_documents(docs: DataFrame, tokenizer: str, size: int = SEQUENCE_TOKENS, end_id: int = END_ID) -> DataFrame:
    """Store every document's tokens as pieces of at most ``size``; only the first piece may be shorter.

    A null text is empty and still has its end id.  ``ids`` are little-endian
    unsigned 32-bit integers.
    """
    return staged(in_small_batches(docs).select("doc_id", "text").mapInArrow(partial(_cut, tokenizer=tokenizer, end_id=end_id, size=size), PIECES), "pieces")


def pack_pieces(pieces: DataFrame, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Give every piece of :func:`cut_documents` its ``sequence_id`` and ``offset``."""
    held = staged(pieces.groupBy("task", "length").agg(F.count("*").alias("held")), "piece-counts")
    counts = np.zeros(size + 1, dtype=np.int64)
    for length, count in held.groupBy("length").agg(F.sum("held")).collect():  # at most `size` rows
        counts[length] = count
    before = held.selectExpr(
        "task", "length", "coalesce(sum(held) OVER (PARTITION BY length ORDER BY task ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before")
    numbered = pieces.join(before, ["task", "length"])
    kept = [f for f in numbered.schema.fields if f.name not in ("number", "before", "task")]
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in kept) + ", sequence_id long, offset long"
    return numbered.mapInArrow(partial(_place, plan=packing_plan(counts, size)), schema)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pack the whole ``documents`` table and list where each piece went."""
    pieces = cut_documents(spark.read.parquet(f"{folder}/documents.parquet"), tokenizer_file("byte_bpe_50k.json"))
    return pack_pieces(pieces.drop("ids")).selectExpr(
        "doc_id", "piece", "start", "CAST(length AS long) AS length", "ids_crc32", "sequence_id", "offset")
