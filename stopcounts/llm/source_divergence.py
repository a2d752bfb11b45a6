"""How differently do the sources of each language use its words?

Each language keeps the words that occur in enough of its documents.  A source
gives every kept word a price: its smoothed share of the source's words, as a whole
number.  Two sources differ by the sum, over all kept words, of the distance between
their prices.

A price depends on nothing but the source and how often the word occurs there, its
count level.  For a block of words, a matrix with one column for each source and
level marks which word has which level where.  Its transpose times itself counts, for
any two sources, how many words have each pair of levels: the joint tables of all
sources at once.  Each pair of levels is priced once and weighted by that count.
Blocks are small, run in parallel and only their sums are put together; sources of a
language with very many of them are paired in blocks as well.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stopcounts.llm.storage import in_small_batches, staged

MIN_DOCUMENTS = 30
SMOOTHING = 5
SCALE = 1_000_000_000
TOP_TERMS = 50
BLOCK_TERMS = 128
BLOCK_SOURCES = 32
PART_BYTES = 1 << 24  # of text that a task counts at a time

# Bytes of words: A-Z become a-z, all bytes beyond ASCII stay, the rest separates words.
_WORD_BYTES = bytes(b | 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def _words(texts: pa.StringArray) -> pa.ListArray:
    """Runs of letters and non-ASCII characters of each text, A-Z in lower case, and some empty ones."""
    _, places, data = texts.buffers()
    lowered = pa.py_buffer(data.to_pybytes().translate(_WORD_BYTES) if data else b"")
    return pc.ascii_split_whitespace(pa.Array.from_buffers(texts.type, len(texts), [None, places, lowered], offset=texts.offset))


def _parts(batch: pa.RecordBatch):
    """Runs of documents with some ``PART_BYTES`` of text, or a single longer one."""
    ends = np.cumsum(pc.binary_length(batch["text"]).to_numpy())
    begin = 0
    while begin < len(ends):
        end = max(begin + 1, int(np.searchsorted(ends, (ends[begin - 1] if begin else 0) + PART_BYTES, side="right")))
        yield (batch[c].take(pa.array(np.arange(begin, end))) for c in ("lang", "source", "text"))
        begin = end


def _count_words(batches):
    """(lang, source, term, n, docs), summed over parts of the task's documents."""
    for batch in batches:
        for lang, source, texts in _parts(batch):
            lang, source, found = lang.dictionary_encode(), source.dictionary_encode(), _words(texts)
            group = lang.indices.to_numpy().astype(np.int64) * len(source.dictionary) + source.indices.to_numpy()
            # Every document has one more word, an empty one, so that a source without words is known.
            coded = pa.concat_arrays([found.flatten(), pa.array([""] * len(texts), found.type.value_type)]).dictionary_encode()
            size = len(coded.dictionary)
            owner = np.concatenate([np.repeat(np.arange(len(texts)), found.value_lengths().to_numpy()), np.arange(len(texts))])
            in_text, times = np.unique(owner * size + coded.indices.to_numpy(), return_counts=True)
            keys, row = np.unique(group[in_text // size] * size + in_text % size, return_inverse=True)
            group, term = np.divmod(keys, size)
            yield pa.RecordBatch.from_arrays([
                lang.dictionary.take(pa.array(group // len(source.dictionary))), source.dictionary.take(pa.array(group % len(source.dictionary))),
                coded.dictionary.take(pa.array(term)), pa.array(np.bincount(row, times).astype(np.int64)), pa.array(np.bincount(row))],
                names=["lang", "source", "term", "n", "docs"])


def term_counts(documents: DataFrame) -> DataFrame:
    """``n`` occurrences and ``docs`` for each ``lang``, ``source`` and ``term``; every source also has an empty term."""
    read = documents.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    found = in_small_batches(read).mapInArrow(_count_words, "lang string, source string, term string, n long, docs long")
    return found.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def price(n: Column, total: Column, kept: Column) -> Column:
    """``1 + floor(SCALE * (n + SMOOTHING) / (total + SMOOTHING * kept))`` in whole numbers of any size."""
    up = (n + SMOOTHING).cast("decimal(20,0)") * F.lit(SCALE).cast("decimal(10,0)")
    down = (total + SMOOTHING * kept).cast("decimal(20,0)")
    return F.coalesce(F.call_function("div", up, F.nullif(down, F.lit(0).cast("decimal(20,0)"))), F.lit(0)) + 1


def joint_distances(cells: pd.DataFrame, near: int, far: int) -> pd.DataFrame:
    """Distances between the sources of two groups over one block of words.

    ``cells`` has ``part`` (the source's group), ``source``, ``term``, ``level`` (occurrences) and ``price``;
    each source also has a row without a term, whose level is the number of words in the block.
    """
    terms, _ = pd.factorize(cells["term"])  # -1 without a term
    sources, names = pd.factorize(cells["source"], sort=True)
    levels = np.where(terms < 0, 0, cells["level"].to_numpy())
    columns, column = np.unique(np.stack([sources, levels]), axis=1, return_inverse=True)
    column = column.ravel()
    prices = np.zeros(columns.shape[1], dtype=np.int64)
    prices[column] = cells["price"]
    first = np.searchsorted(columns[0], np.arange(len(names)))  # the column of level 0 of each source
    marks = np.zeros((terms.max(initial=-1) + 1, len(prices)), dtype=np.float32)  # sums of up to 2**24 ones are exact
    marks[:, first] = 1
    there = terms >= 0
    unused = cells["level"].to_numpy()[~there].max(initial=0) - len(marks)  # words that all these sources lack
    marks[terms[there], first[sources[there]]] = 0
    marks[terms[there], column[there]] = 1
    part = np.zeros(len(names), dtype=np.int64)
    part[sources] = cells["part"]
    bounds, found = np.append(first, len(prices)), []
    other = np.flatnonzero(part == far)
    for one in np.flatnonzero(part == near):
        own = slice(bounds[one], bounds[one + 1])
        joint = (marks[:, own].T @ marks).astype(np.int64)  # how many words have each pair of levels
        joint[0, first] += unused
        priced = (joint * np.abs(prices[own, None] - prices)).sum(axis=0)
        found.append(pd.DataFrame({"source": names[one], "item": names[other], "value": np.add.reduceat(priced, first)[other]}))
    out = pd.concat(found) if found else pd.DataFrame({"source": [], "item": [], "value": []})
    return out[out["source"] != out["item"]]


def _distances_of_block(key: tuple, cells: pd.DataFrame) -> pd.DataFrame:
    lang, _, near, far = key
    found = joint_distances(cells, near, far)
    if near != far:  # the joint table of two groups serves both
        found = pd.concat([found, found.rename(columns={"source": "item", "item": "source"})])
    return found.assign(lang=lang)[["lang", "source", "item", "value"]]


def source_divergence(documents: DataFrame, min_documents: int = MIN_DOCUMENTS, top: int = TOP_TERMS,
                      block_terms: int = BLOCK_TERMS, block_sources: int = BLOCK_SOURCES) -> DataFrame:
    """Ranked differences for each ``lang`` and ``source`` of ``documents``.

    Rows with ``part`` = ``pair`` give the distance to every other source of the
    language; those with ``term`` the ``top`` words that the source uses more than
    its language does, and by how much.  ``rank`` follows ``value``, highest first, then
    ``item``.  Null text, lang and source count as empty; an empty text has no words,
    but its source appears.  Distances are 0 where a language keeps no word.
    """
    counts = staged(term_counts(documents), "term-counts")
    kept = counts.where("term <> ''").groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.sum("n").alias("lang_n"))
    kept = staged(kept.where(F.col("docs") >= min_documents).drop("docs"), "kept-terms")
    langs = kept.groupBy("lang").agg(F.count("*").alias("kept"), F.sum("lang_n").alias("lang_total"))
    used = staged(counts.drop("docs").join(kept, ["lang", "term"]), "counts-of-kept-terms")
    groups = counts.where("term = ''").select("lang", "source").join(
        used.groupBy("lang", "source").agg(F.sum("n").alias("total")), ["lang", "source"], "left").join(langs, "lang", "left").na.fill(0)
    blocks = F.ceil(F.greatest(F.col("kept"), F.lit(1)) / block_terms)
    groups = staged(groups.withColumns({
        "blocks": blocks, "part": F.floor((F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1) / block_sources)}), "sources")
    parts = groups.groupBy("lang").agg((F.max("part") + 1).alias("parts"))
    groups = groups.join(parts, "lang")

    block = F.pmod(F.xxhash64("term"), F.col("blocks")).alias("block")
    sizes = kept.join(groups.select("lang", "blocks").distinct(), "lang").groupBy("lang", block).agg(F.count("*").alias("level"))
    none = groups.select("*", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), F.lit(0).cast("long").alias("n"))
    none = none.join(sizes, ["lang", "block"], "left").na.fill(0, ["level"])
    some = used.join(groups, ["lang", "source"]).select("*", block, F.col("n").alias("level"))
    priced = some.unionByName(none, allowMissingColumns=True).withColumn("price", price(F.col("n"), F.col("total"), F.col("kept")))
    cells = priced.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).select(
        "lang", "block", F.least("part", "other").alias("near"), F.greatest("part", "other").alias("far"), "part", "source", "term", "level", "price")
    pairs = cells.groupBy("lang", "block", "near", "far").applyInPandas(_distances_of_block, "lang string, source string, item string, value long")
    pairs = pairs.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))

    above = F.col("price") - price(F.col("lang_n"), F.col("lang_total"), F.col("kept"))
    terms = priced.where("n > 0").select("lang", "source", F.col("term").alias("item"), above.alias("value")).where("value > 0")
    order = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))

    def ranked(df: DataFrame, part: str) -> DataFrame:
        return df.select("lang", "source", F.lit(part).alias("part"), "item", "value", order.alias("rank"))

    return ranked(pairs, "pair").unionByName(ranked(terms, "term").where(F.col("rank") <= top))


def source_differences(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the sources of the whole ``documents`` table."""
    return source_divergence(spark.read.parquet(f"{folder}/documents.parquet"))
