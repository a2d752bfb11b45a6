"""Toxicity by compression distance: which of two dictionaries compresses a text better?

Two small zstandard dictionaries are trained from labelled documents.  Both
start with passages of ordinary texts, those that hold most of what such texts
share.  The toxic one goes on with passages of toxic texts, those that hold most
of what is rare elsewhere.  Every text is cut into windows of eight words.
Where a window is shorter under the toxic dictionary, it reads like a toxic
passage.  How many windows of a text save how many bytes, against its length,
gives the score; the weights are calibrated on the labelled documents so that
0.5 is an even chance.

Labelled and scored texts are read whole.  Only counts, short passages and the
features of the labelled texts leave the tasks, never a text.  A null text
counts as an empty one.
"""

from __future__ import annotations

import heapq
from collections import Counter
from collections.abc import Callable, Iterable
from functools import partial
from math import sqrt

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stopcounts.llm.storage import in_small_batches, staged

SAMPLE = 1500  # labelled documents of each class that the model learns from
WINDOW_WORDS = 8
PASSAGE_WORDS = 3
PASSAGES = 40  # of each labelled text that may enter a dictionary
ORDINARY_BYTES, TOXIC_BYTES = 300, 500
GRAM = 6  # characters whose repetition a dictionary is to save
SURPLUS = 6  # standard deviations by which toxic texts must exceed what chance would give
SAVINGS = (2, 3, 4, 5, 6, 8, 10)  # bytes saved in a window, counted from each of these on

# Bytes that no text window holds.  Both dictionaries have them and every window
# ends with them, so that the fixed cost of a match is paid in both cases.
MARK = bytes(range(1, 9)) + bytes(range(14, 26))


def _words(text: str | None) -> list[str]:
    return (text or "").lower().split()


def _grams(words: Iterable[str]) -> set[str]:
    """Runs of characters within words that are long enough to be matched."""
    return {f" {w}"[i:i + GRAM] for w in set(words) if len(w) >= GRAM - 2 for i in range(max(1, len(w) + 2 - GRAM))}


def count_grams(texts: Iterable[str | None]) -> Counter:
    """In how many texts each run of characters occurs; the empty run occurs in all."""
    found = Counter()
    for text in texts:
        found.update(_grams(_words(text)))
        found[""] += 1
    return found


def _common(texts: int) -> int:
    """Texts of a class in which a run must occur to count."""
    return max(3, texts // 60)


def gram_values(ordinary: Counter, toxic: Counter) -> tuple[dict[str, float], dict[str, float]]:
    """What it is worth to hold each run: for ordinary texts its frequency, for toxic ones its surplus over chance."""
    shared = {g: float(n) for g, n in ordinary.items() if g and n >= _common(ordinary[""])}
    marked, share = {}, toxic[""] / max(1, ordinary[""])
    for gram, n in toxic.items():
        expected = (ordinary[gram] + 1) * share
        surplus = (n - expected) / sqrt(expected + 1)
        if gram and n >= _common(toxic[""]) and surplus > SURPLUS and n > 4 * expected:
            marked[gram] = surplus
    return shared, marked


def best_passages(text: str | None, values: dict[str, float]) -> list[str]:
    """The passages of a text that are worth most for their length."""
    words = _words(text)
    worth = {w: sum(values.get(g, 0) for g in _grams([w])) for w in set(words)}
    found = {}
    for k in range(max(1, len(words) - PASSAGE_WORDS + 1)):
        part = words[k:k + PASSAGE_WORDS]
        if value := sum(worth[w] for w in part):
            passage = " ".join(part)
            found[passage] = value / (len(passage) + GRAM)
    return heapq.nlargest(PASSAGES, found, key=lambda p: (found[p], p))


def cover(passages: Iterable[str], values: dict[str, float], size: int) -> str:
    """Passages chosen one by one for what the earlier ones do not hold yet; the best come last, where matches are cheapest."""
    left = dict(values)

    def worth(passage: str) -> float:
        return sum(left.get(g, 0) for g in _grams(passage.split())) / (len(passage) + GRAM)

    heap = [(-worth(p), p) for p in set(passages)]
    heapq.heapify(heap)
    chosen = []
    while heap and sum(map(len, chosen)) < size:
        _, passage = heapq.heappop(heap)
        now = worth(passage)
        if heap and now < -heap[0][0]:
            if now > 0:
                heapq.heappush(heap, (-now, passage))
        elif now > 0:
            chosen.append(f" {passage}")
            for gram in _grams(passage.split()):
                left.pop(gram, None)
    return "".join(reversed(chosen))


class CompressionScore:
    """Two dictionaries and the calibration of their difference."""

    def __init__(self, toxic: bytes, ordinary: bytes):
        self.dictionaries = (toxic, ordinary)
        self.centre = self.spread = self.weights = None

    def __getstate__(self):
        return {k: v for k, v in self.__dict__.items() if k != "compressors"}

    def _open(self) -> list[zstandard.ZstdCompressor]:
        if "compressors" not in self.__dict__:
            how = zstandard.ZstdCompressionParameters(
                min_match=5, strategy=zstandard.STRATEGY_DFAST, window_log=12, hash_log=12, chain_log=12, search_log=4,
                write_checksum=False, write_content_size=False, write_dict_id=False)
            self.compressors = []
            for content in self.dictionaries:
                known = zstandard.ZstdCompressionDict(MARK + content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
                known.precompute_compress(compression_params=how)
                self.compressors.append(zstandard.ZstdCompressor(dict_data=known, compression_params=how))
        return self.compressors

    def features(self, words: list[str]) -> list[float]:
        toxic, ordinary = (c.compress for c in self._open())
        saved = np.zeros(1 + max(1, -(-len(words) // WINDOW_WORDS)), dtype=np.int64)
        for k in range(0, len(words), WINDOW_WORDS):
            window = " ".join(["", *words[k:k + WINDOW_WORDS]]).encode("utf-8", "replace") + MARK
            saved[k // WINDOW_WORDS] = len(ordinary(window)) - len(toxic(window))
        windows = len(saved) - 1
        counts = [int((saved >= s).sum()) for s in SAVINGS]
        return [np.log((c + 0.3) / (windows + 5)) for c in counts] + [min(c, 3) for c in counts] + [np.log(windows)]

    def calibrate(self, rows: np.ndarray, toxic: np.ndarray, steps: int = 4000) -> None:
        """Logistic regression by gradient descent."""
        self.centre, self.spread = rows.mean(axis=0), rows.std(axis=0) + 1e-6
        x = np.column_stack([(rows - self.centre) / self.spread, np.ones(len(rows))])
        self.weights = np.zeros(x.shape[1])
        for _ in range(steps):
            chance = 1 / (1 + np.exp(-(x @ self.weights)))
            self.weights -= 0.3 * (x.T @ (chance - toxic) / len(rows) + 1e-4 * self.weights)

    def score(self, texts: list[str | None]) -> np.ndarray:
        """Chance of each text to be toxic; 0 when no toxic text was known in training."""
        if self.weights is None or not texts:
            return np.zeros(len(texts))
        x = (np.array([self.features(_words(t)) for t in texts]) - self.centre) / self.spread
        return 1 / (1 + np.exp(-(x @ self.weights[:-1] + self.weights[-1])))


def _learn(
    counts: list[Counter], passages: Callable[[int, dict[str, float]], Iterable[str]],
    features: Callable[[CompressionScore], tuple[np.ndarray, np.ndarray]], toxic_share: float | None,
) -> CompressionScore:
    """Dictionaries from the counts and passages of both classes, then their calibration."""
    ordinary, toxic = (
        cover(passages(kind, values), values, size) for kind, values, size in zip((0, 1), gram_values(*counts), (ORDINARY_BYTES, TOXIC_BYTES)))
    model = CompressionScore(f"{ordinary}{toxic} ".encode("utf-8", "replace"), f"{ordinary} ".encode("utf-8", "replace"))
    if all(c[""] for c in counts):
        rows, labels = features(model)
        model.calibrate(rows, labels)
        if toxic_share is not None:  # the sample may hold more toxic texts than the corpus
            seen = labels.mean()
            model.weights[-1] += np.log(toxic_share / (1 - toxic_share)) - np.log(seen / (1 - seen))
    return model


def train(texts: list[str | None], toxic: list[int], toxic_share: float | None = None) -> CompressionScore:
    """Learn from texts at hand; ``toxic_share`` is that of all labelled texts."""
    groups = [[t for t, is_toxic in zip(texts, toxic) if is_toxic == kind] for kind in (0, 1)]
    return _learn(
        [count_grams(g) for g in groups], lambda kind, values: {p for t in groups[kind] for p in best_passages(t, values)},
        lambda model: (np.array([model.features(_words(t)) for t in texts]), np.array(toxic, dtype=float)), toxic_share)


def held_out():
    """A fifth of the documents, by checksum of the id, which is never learnt from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def _counts(frames):
    found = (Counter(), Counter())
    for frame in frames:
        for kind in (0, 1):
            found[kind].update(count_grams(frame["text"][frame["toxic"] == kind]))
    for kind in (0, 1):
        yield pd.DataFrame({"toxic": kind, "gram": pd.Series(list(found[kind]), dtype=object), "n": list(found[kind].values())})


def _passages(frames, values: dict[str, float]):
    for frame in frames:
        yield pd.DataFrame({"passage": sorted({p for text in frame["text"] for p in best_passages(text, values)})}, dtype=object)


def _features(frames, model: CompressionScore):
    for frame in frames:
        yield pd.DataFrame({"toxic": frame["toxic"], "row": [model.features(_words(t)) for t in frame["text"]]})


def train_on_labels(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> CompressionScore:
    """Learn from at most ``sample`` labelled documents of each class, those whose ids hash lowest.

    The driver gets the runs of characters found in at least a sixtieth of a
    class, at most ``PASSAGES`` short passages and one row of features a text.
    """
    known = labels.where(~held_out() & F.col("toxic").isin(0, 1)).select("doc_id", F.col("toxic").cast("int").alias("toxic")).distinct()
    sizes = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    chosen = [known.where(F.col("toxic") == kind).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample) for kind in (0, 1)]
    rows = in_small_batches(staged(docs.select("doc_id", "text").join(F.broadcast(chosen[0].union(chosen[1])), "doc_id").select("text", "toxic"), "labelled-texts"))

    grams = rows.mapInPandas(_counts, "toxic int, gram string, n long").groupBy("toxic", "gram").agg(F.sum("n").alias("n"))
    per_gram = grams.groupBy("gram").agg(*(F.coalesce(F.sum(F.when(F.col("toxic") == kind, F.col("n"))), F.lit(0)).alias(f"n{kind}") for kind in (0, 1)))
    texts = {kind: min(sizes.get(kind, 0), sample) for kind in (0, 1)}
    often = per_gram.where((F.col("gram") == "") | (F.col("n0") >= _common(texts[0])) | (F.col("n1") >= _common(texts[1]))).collect()
    counts = [Counter({r["gram"]: r[f"n{kind}"] for r in often}) for kind in (0, 1)]

    def passages(kind: int, values: dict[str, float]) -> list[str]:
        found = rows.where(F.col("toxic") == kind).mapInPandas(partial(_passages, values=values), "passage string")
        return [r["passage"] for r in found.distinct().collect()]

    def features(model: CompressionScore) -> tuple[np.ndarray, np.ndarray]:
        found = rows.mapInPandas(partial(_features, model=model), "toxic int, row array<double>").orderBy("toxic", "row").collect()
        return np.array([r["row"] for r in found]), np.array([r["toxic"] for r in found], dtype=float)

    return _learn(counts, passages, features, sizes[1] / (sizes[0] + sizes[1]) if len(sizes) == 2 else None)


def _score(frames, model: CompressionScore):
    for frame in frames:
        yield pd.DataFrame({"doc_id": frame["doc_id"], "held_out": frame["held_out"], "score": model.score(frame["text"].tolist())})


def score_documents(docs: DataFrame, model: CompressionScore) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` and ``predicted`` of every row; a null text counts as empty."""
    key = docs.schema["doc_id"].dataType.simpleString()
    return in_small_batches(docs).select("doc_id", held_out().alias("held_out"), "text").mapInPandas(
        partial(_score, model=model), f"doc_id {key}, held_out boolean, score double").withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int"))


def _without_toxic(batches, model: CompressionScore):
    for batch in batches:
        yield batch.filter(pa.array(model.score(batch.column("text").to_pylist()) < 0.5))


def drop_toxic(docs: DataFrame, model: CompressionScore) -> DataFrame:
    """The rows of ``docs``, columns unchanged, that the model does not call toxic."""
    return in_small_batches(docs).mapInArrow(partial(_without_toxic, model=model), docs.schema)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Learn from ``labels`` and score the whole ``documents`` table."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return score_documents(docs, train_on_labels(docs, spark.read.parquet(f"{folder}/labels.parquet")))
