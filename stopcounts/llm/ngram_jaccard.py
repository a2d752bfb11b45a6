"""Near-duplicate documents: an exact Jaccard join on word shingles.

Two documents are linked when their sets of five-word shingles have a Jaccard
similarity of 0.8 or more.  A linked document shares at least T = 80 % of its
shingles with its partner, so the join is a T-occurrence search: find the
documents that occur in at least T of the inverted lists of a document's
shingles.  Three steps make it fit a cluster, and none of them loses a link:

1. Equal sets are one set from here on.  Of every set, the shingles with the
   smallest hashes (a little over a fifth) are looked up among all other sets.
   A set with too few hits there cannot reach T with anyone.
2. The shingles of the remaining sets are counted.  A set of which less than
   80 % occur elsewhere drops out.  The others form families: sets that share
   one of their n - T + 1 rarest shingles, which all linked sets do.
3. Each family is searched with its own inverted lists by DivideSkip: the short
   lists are merged, the longest T - 1 at most are only probed by binary search
   for the few candidates left.  Found sets leave the index, so that a family
   of thousands of copies takes about one search instead of all pairs.

Families above ``block`` sets are searched as pairs of blocks, which keeps each
task's memory bounded.
"""

from __future__ import annotations

from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stopcounts.llm.components import components
from stopcounts.llm.hashing import set_digest, shingles, word_hashes
from stopcounts.llm.storage import in_small_batches, small_or_shuffled, staged

SHINGLE_WORDS = 5
SIMILARITY = 80  # per cent
PART_SHINGLES = 2_000_000  # that a task compares before it passes them on
BLOCK = 5_000  # sets of a family that one task indexes at most, from either side


def _required(n, similarity: int):
    """Least overlap of a set of ``n`` shingles with any set it is linked with."""
    return -(-n * similarity // 100)


def _sets(batch: pa.RecordBatch, words: int):
    """(row, digest, shingles) of every text with a word."""
    for row, text in enumerate(batch.column("text").to_pylist()):
        found = shingles(word_hashes(text or ""), words)
        if len(found):
            yield row, set_digest(found), found


def _describe(batches, words: int):
    for batch in batches:
        sizes, digests = [0] * batch.num_rows, [None] * batch.num_rows
        for row, digest, found in _sets(batch, words):
            sizes[row], digests[row] = len(found), digest
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(digests, pa.int64())],
            names=["doc_id", "n_shingles", "set_id"])


def _first_shingles(batches, words: int, similarity: int):
    """The smallest shingles of every set, with those met twice in a part of the task counted at once.

    A row (set, token, 0) says that the set has the token; set 0 stands for
    several sets of the part.  A row (set, set, hits) carries what the part
    has already settled.  A token in every document thus costs a row a part.
    """
    own, held = {}, 0
    for batch in chain(batches, [None]):
        for _, digest, found in _sets(batch, words) if batch else ():
            if digest not in own:
                own[digest] = found[:len(found) - _required(len(found), similarity) + max(1, len(found) // 20)].copy()
                held += len(own[digest])
        if own and (held >= PART_SHINGLES or not batch):
            yield _counted_at_once(own)
            own, held = {}, 0


def _counted_at_once(own: dict[int, np.ndarray]) -> pa.RecordBatch:
    ids, firsts = np.fromiter(own, dtype=np.int64, count=len(own)), list(own.values())
    owner = np.repeat(np.arange(len(ids)), [len(x) for x in firsts])
    tokens, place, counts = np.unique(np.concatenate(firsts), return_inverse=True, return_counts=True)
    several = counts[place] > 1
    hits = np.bincount(owner[several], minlength=len(ids))
    holder = np.zeros(len(tokens), dtype=np.int64)
    holder[place[~several]] = ids[owner[~several]]
    some = hits > 0
    return pa.RecordBatch.from_arrays(
        [pa.array(np.concatenate([holder, ids[some]])),
         pa.array(np.concatenate([tokens.view(np.int64), ids[some]])),
         pa.array(np.concatenate([np.zeros(len(tokens), dtype=np.int64), hits[some]]))],
        names=["set_id", "token", "hits"])


def _all_shingles(batches, words: int):
    """(set, size, token) for each shingle of the wanted sets."""
    for batch in batches:
        wanted = batch.column("set_id").to_pylist()
        own = {digest: found for row, digest, found in _sets(batch, words) if digest == wanted[row]}
        if own:
            sizes = [len(x) for x in own.values()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(np.fromiter(own, dtype=np.int64, count=len(own)), sizes)),
                 pa.array(np.repeat(np.array(sizes, dtype=np.int64), sizes)),
                 pa.array(np.concatenate(list(own.values())).view(np.int64))],
                names=["set_id", "n", "token"])


class InvertedLists:
    """Inverted lists over the sets of one family, searched by DivideSkip."""

    def __init__(self, members: np.ndarray, sets: list[np.ndarray]):
        owner = np.repeat(members, [len(sets[m]) for m in members])
        tokens = np.concatenate([sets[m] for m in members]) if len(members) else np.empty(0, dtype=np.int64)
        order = np.lexsort((owner, tokens))
        self.owner = owner[order]
        self.tokens, self.begin, self.length = np.unique(tokens[order], return_index=True, return_counts=True)

    def overlaps(self, own: np.ndarray, required: int, universe: int) -> tuple[np.ndarray, np.ndarray]:
        """Members in at least ``required`` lists of ``own``'s tokens, and in how many."""
        at = np.minimum(np.searchsorted(self.tokens, own), len(self.tokens) - 1)
        at = at[self.tokens[at] == own]
        if len(at) < required:
            return np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64)
        at = at[np.argsort(self.length[at], kind="stable")]
        cut = len(at) - required + 1  # what is in `required` lists is in one of these
        cut = max(cut, int(np.searchsorted(self.length[at], 8, side="right")))  # very short lists merge faster than they probe
        short, long = at[:cut], at[cut:]
        merged = np.concatenate([self.owner[self.begin[k]:self.begin[k] + self.length[k]] for k in short])
        counts = np.bincount(merged, minlength=universe)
        found = np.flatnonzero(counts >= max(1, required - len(long)))
        counts = counts[found]
        for left, k in enumerate(long):
            members = self.owner[self.begin[k]:self.begin[k] + self.length[k]]
            where = np.minimum(np.searchsorted(members, found), len(members) - 1)
            counts = counts + (members[where] == found)
            alive = counts + (len(long) - left - 1) >= required
            found, counts = found[alive], counts[alive]
            if not len(found):
                break
        return found, counts


def linked_groups(sizes: np.ndarray, sets: list[np.ndarray], similarity: int) -> np.ndarray:
    """For each set, the first set it is connected with through links (itself if none)."""
    root = np.arange(len(sets))
    free = np.ones(len(sets), dtype=bool)
    lists, indexed = InvertedLists(root, sets), len(sets)
    for start in range(len(sets)):
        if not free[start]:
            continue
        free[start] = False
        waiting = [start]
        while waiting:
            one = waiting.pop()
            if free.sum() * 2 < indexed:
                rest = np.flatnonzero(free)
                lists, indexed = InvertedLists(rest, sets), len(rest)
            if not indexed:
                return root
            found, common = lists.overlaps(sets[one], int(_required(sizes[one], similarity)), len(sets))
            linked = found[free[found] & (100 * common >= similarity * (sizes[one] + sizes[found] - common))]
            free[linked] = False
            root[linked] = start
            waiting.extend(linked.tolist())
    return root


def _search_family(table: pa.Table, similarity: int) -> pa.Table:
    ids = table.column("set_id").to_numpy()
    order = np.argsort(ids, kind="stable")
    tokens = table.column("tokens").combine_chunks()
    offsets, values = tokens.offsets.to_numpy(), tokens.values.to_numpy()
    sets = [np.sort(values[offsets[k]:offsets[k + 1]]) for k in order]
    root = linked_groups(table.column("n").to_numpy()[order], sets, similarity)
    return pa.table({"a": ids[order], "b": ids[order][root]})


def near_duplicate_groups(docs: DataFrame, words: int = SHINGLE_WORDS, similarity: int = SIMILARITY, block: int = BLOCK) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` (smallest linked ``doc_id``) of every row of ``docs``.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  A text
    without words, or null, has no shingles and is linked with nothing; a text
    of fewer than ``words`` words is one shingle.  Repeated rows each get a row.
    Sets are told apart by a 64-bit digest.
    """
    docs = in_small_batches(docs.select("doc_id", "text"))
    key = docs.schema["doc_id"].dataType.simpleString()
    described = staged(docs.mapInArrow(partial(_describe, words=words), f"doc_id {key}, n_shingles long, set_id long"), "sets")
    sets = described.where("set_id IS NOT NULL").groupBy("set_id").agg(
        F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n"))

    firsts = docs.select("text").mapInArrow(
        partial(_first_shingles, words=words, similarity=similarity), "set_id long, token long, hits long")
    hits = firsts.selectExpr(
        "set_id", "hits", "hits = 0 AND min(set_id) OVER (PARTITION BY token) <> max(set_id) OVER (PARTITION BY token) AS shared")
    hits = hits.where("set_id <> 0 AND (shared OR hits > 0)").groupBy("set_id").agg(
        F.sum(F.when(F.col("shared"), 1).otherwise(F.col("hits"))).alias("hits"))
    least = F.greatest(F.lit(1), F.floor(F.ceil(F.col("n") * similarity / 100) / 20))
    possible = staged(sets.join(hits, "set_id").where(F.col("hits") >= least).select("set_id", "doc_id"), "possible-sets")

    wanted = small_or_shuffled(possible.withColumnRenamed("doc_id", "wanted"))
    tokens = docs.join(wanted, F.col("doc_id").eqNullSafe(F.col("wanted"))).select("text", "set_id").mapInArrow(
        partial(_all_shingles, words=words), "set_id long, n long, token long")
    common = tokens.groupBy("token").agg(
        F.count("*").alias("held"), F.min("set_id").alias("x"), F.max("set_id").alias("y")).where("x <> y").select("token", "held")
    required = F.ceil(F.col("n") * similarity / 100).cast("int")
    candidates = staged(
        tokens.join(common, "token").groupBy("set_id").agg(
            F.first("n").alias("n"), F.sort_array(F.collect_set(F.struct("held", "token"))).alias("tokens"))
        .where(F.size("tokens") >= required)
        .select("set_id", "n", F.col("tokens.token").alias("tokens")), "candidate-sets")

    rare = candidates.select("set_id", F.explode(F.slice("tokens", F.lit(1), F.size("tokens") - required + 1)).alias("token"))
    leader = rare.groupBy("token").agg(F.min("set_id").alias("leader"))
    families = components(rare.join(leader, "token").selectExpr("set_id AS a", "leader AS b"))
    sized = families.groupBy("component").agg(F.ceil(F.count("*") / block).cast("int").alias("blocks"))
    families = families.join(sized, "component").withColumn("own", F.expr("CAST(pmod(xxhash64(node), blocks) AS int)"))
    families = families.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).selectExpr(
        "node AS set_id", "component AS family", "least(own, other) AS low", "greatest(own, other) AS high")

    def search(family: pa.Table) -> pa.Table:
        return _search_family(family, similarity)

    links = candidates.join(families, "set_id").groupBy("family", "low", "high").applyInArrow(search, "a long, b long")

    groups = components(links).selectExpr("node AS set_id", "component")
    whole = sets.join(groups, "set_id")
    smallest = whole.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    linked = whole.join(smallest, "component").select("set_id", "component_id")
    alone = sets.join(groups, "set_id", "left_anti").selectExpr("set_id", "doc_id AS component_id")
    return described.join(linked.union(alone), "set_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """``docs`` with the document of the smallest ``doc_id`` of every group of near duplicates.

    Documents linked with nothing stay, rows without a ``doc_id`` too.
    """
    groups = near_duplicate_groups(docs, **options)
    leaving = staged(groups.where("doc_id <> component_id").select("doc_id").distinct(), "near-duplicates")
    return docs.join(small_or_shuffled(leaving), "doc_id", "left_anti").select(*docs.columns)


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the whole ``documents`` table."""
    return near_duplicate_groups(spark.read.parquet(f"{folder}/documents.parquet"))
