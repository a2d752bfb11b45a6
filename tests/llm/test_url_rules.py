"""URL rules against regular expressions and hand-made cases."""

from __future__ import annotations

import random
import re

from stopcounts.llm.url_rules import GlobAutomaton, Rule, host_rule, judge_urls, site_rule


def as_regex(glob: str) -> re.Pattern:
    """The same glob as a backtracking pattern: before its first slash, wildcards stay in the host."""
    host, slash, path = glob.partition("/")
    steps = [{"*": "[^/]*", "?": "[^/]"}.get(c, re.escape(c)) for c in host]
    steps += [slash, *({"*": ".*", "?": "."}.get(c, re.escape(c)) for c in path)]
    return re.compile("(?s)" + "".join(steps))


def test_automaton_agrees_with_regular_expressions():
    rnd = random.Random(5)
    globs = ["".join(rnd.choices("ab.é*?/", k=rnd.randint(0, 9))) for _ in range(300)]
    globs = [g for g in globs if "/" in g or not g] + ["*", "a*b", "??", "*.a/*", "a/*b?"]
    texts = ["".join(rnd.choices("ab.é/", weights=(4, 4, 2, 1, 1), k=rnd.randint(0, 12))) for _ in range(2000)] + ["", "a" * 300, "é" * 70]
    want = [next((k for k, g in enumerate(globs) if as_regex(g).fullmatch(t)), -1) for t in texts]
    assert len(GlobAutomaton(globs).first) > 2  # the bits take several words
    assert GlobAutomaton(globs).first_match(texts).tolist() == want
    assert len(set(want)) > 15


def test_automaton_without_globs_or_texts():
    assert GlobAutomaton([]).first_match(["a", ""]).tolist() == [-1, -1]
    assert GlobAutomaton(["a*"]).first_match([]).tolist() == []


def test_the_longest_rule_decides(spark):
    cases = {  # url: (host, path, rule, verdict)
        "https://www.example.com/en/1?page=2": ("www.example.com", "/en/1", "www.example.com/en/", "allow"),
        "https://m.www.EXAMPLE.com/en/": ("m.www.example.com", "/en/", "www.example.com/en/", "allow"),
        "http://a.example.com/en/1#top": ("a.example.com", "/en/1", "example.com/en/", "block"),
        "http://a.example.com/EN/1": ("a.example.com", "/EN/1", "com/", "allow"),
        "http://notexample.com/en/1": ("notexample.com", "/en/1", "com/", "allow"),
        "http://example.com": ("example.com", "", None, "allow"),
        "http://example.com?x=/en/": ("example.com", "", None, "allow"),
        "https://b.net/es/": ("b.net", "/es/", "net/es/", "block"),
        "https://b.net/fr": ("b.net", "/fr", None, "allow"),
        "https://b.org/c.com/en/": ("b.org", "/c.com/en/", None, "allow"),
        "https://spam-farm.example.org/en/7": ("spam-farm.example.org", "/en/7", None, "block"),
        "https://spam-farm.example.org": ("spam-farm.example.org", "", None, "block"),
        "https://b.org/spam": ("b.org", "/spam", None, "allow"),
        "https://spam.example.com/de/1": ("spam.example.com", "/de/1", "com/", "allow"),
        "x://y://z.com/a": ("y:", "//z.com/a", None, "allow"),
        "://com/": ("com", "/", "com/", "allow"),
        "example.com/en/": ("", "", None, "allow"),
        "": ("", "", None, "allow"), None: ("", "", None, "allow"),
        "http://é.com/\n" + "x" * 9000: ("é.com", "/\n" + "x" * 9000, "com/", "allow"),
    }
    rows = [(k, url, "own", "kept") for k, url in enumerate(cases)] * 2
    got = judge_urls(spark.createDataFrame(rows, "page_id long, url string, rule string, verdicts string")).collect()
    assert len(got) == len(rows)
    for r in got:
        assert (r.host, r.path, r.rule, r.verdict) == cases[r.url], r.url
        assert r.verdicts == "kept"


def test_own_rules_and_an_empty_table(spark):
    rules = [site_rule("allow", "a.org/"), Rule("b.org/x?z", "block", ("b.org/x?z",))]
    pages = spark.createDataFrame([("s://a.org/",), ("s://b.org/xyz",), ("s://b.org/xé",), ("s://bad.org",)], "url string")
    got = judge_urls(pages, rules, [host_rule("block", "bad.*")], default="review")
    assert [(r.rule, r.verdict) for r in got.collect()] == [("a.org/", "allow"), ("b.org/x?z", "block"), (None, "review"), (None, "block")]
    assert judge_urls(pages.limit(0)).count() == 0
    assert [r.verdict for r in judge_urls(pages, [], []).collect()] == ["allow"] * 4
