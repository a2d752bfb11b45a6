"""Source differences against a plain calculation in whole numbers."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import pytest

from stopcounts.llm.source_divergence import source_divergence

WORD = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def plain(rows, min_documents: int, top: int) -> set[tuple]:
    """The whole result from (lang, source, text) rows, word by word."""
    counts, docs = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in rows:
        found = ["".join(c.lower() if c < "\x80" else c for c in w) for w in WORD.findall(text or "")]
        counts[lang or "", source or ""].update(found)
        docs[lang or ""].update(set(found))
    out = set()
    for lang in docs:
        kept = sorted(t for t, n in docs[lang].items() if n >= min_documents)
        groups = {s: c for (lg, s), c in counts.items() if lg == lang}

        def prices(c):
            total = sum(c[t] for t in kept) + 5 * len(kept)
            return {t: 1 + 10**9 * (c[t] + 5) // total for t in kept}

        all_of_it = prices(sum(groups.values(), Counter()))
        priced = {s: prices(c) for s, c in groups.items()}
        for s, p in priced.items():
            pairs = [(-sum(abs(p[t] - q[t]) for t in kept), o) for o, q in priced.items() if o != s]
            terms = [(all_of_it[t] - p[t], t) for t in kept if groups[s][t] and p[t] > all_of_it[t]]
            for part, found, most in (("pair", pairs, None), ("term", terms, top)):
                found.sort(key=lambda x: (x[0], x[1].encode()))
                out |= {(lang, s, part, item, -value, k) for k, (value, item) in enumerate(found[:most], 1)}
    return out


def result(documents, **settings) -> set[tuple]:
    rows = source_divergence(documents, **settings).collect()
    assert len(rows) == len(set(map(tuple, rows)))
    return {tuple(r) for r in rows}


@pytest.mark.parametrize("folder", ["small_folder", "odd_folder"])
def test_whole_tables(spark, request, folder):
    documents = spark.read.parquet(f"{request.getfixturevalue(folder)}/documents.parquet")
    rows = [tuple(r) for r in documents.select("lang", "source", "text").collect()]
    assert result(documents) == plain(rows, 30, 50)


# Made up for the test: words in several cases and alphabets, empty and null fields, a language without kept words.
ROWS = [("en", "a", "The cat, the CAT"), ("en", "a", "the dog"), ("en", "b", "a dog a dog don't"), ("en", "c", None), ("en", None, "the É é 12"),
        ("en", "d", "é the " * 3000), (None, "a", "alone"), ("xx", "a", "once"), ("xx", "b", ""), ("en", "a", "The cat, the CAT")]


def test_blocks_of_words_and_sources_change_nothing(spark):
    documents = spark.createDataFrame([(*row, "own") for row in ROWS], "lang string, source string, text string, term string")
    want = plain(ROWS, 2, 3)
    assert ("xx", "a", "pair", "b", 0, 1) in want and {r[0] for r in want} == {"en", "xx"}
    assert result(documents, min_documents=2, top=3) == want
    assert result(documents, min_documents=2, top=3, block_terms=1, block_sources=2) == want
    assert result(documents.limit(0)) == set()
