"""Allow and block rules for URLs, matched all at once by a bit-parallel automaton.

A rule is a glob over the canonical URL, which is the host in lower case and
the path, without scheme, query and fragment.  ``*`` stands for any run of
characters and ``?`` for one character; neither leaves the host, so that
``*.com/*`` never matches ``com/`` inside a path.

All globs are packed into one row of bits, one bit for each place in a glob.
Reading a byte shifts the row by one and keeps the bits whose place accepts that
byte (Shift-And); places before a star also keep their own bit.  A batch of URLs
advances together, one byte of each at a time, whatever the number of rules.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

U64 = np.uint64
CELLS = 1 << 22  # 64-bit words of automaton state held at a time: 32 MB


@dataclass(frozen=True)
class Rule:
    """A verdict for the URLs that match one of ``globs``; ``name`` is None for general patterns."""

    name: str | None
    verdict: str
    globs: tuple[str, ...]


def site_rule(verdict: str, site: str) -> Rule:
    """A rule for a host, all its subdomains, and the paths that begin as the site's does (``example.com/en/``)."""
    return Rule(site, verdict, (f"{site}*", f"*.{site}*"))


def host_rule(verdict: str, host: str) -> Rule:
    """A rule for every URL whose host matches a glob, whatever its path."""
    return Rule(None, verdict, (host, f"{host}/*"))


SITE_RULES = (
    site_rule("allow", "com/"),
    site_rule("block", "example.com/en/"),
    site_rule("allow", "www.example.com/en/"),
    site_rule("block", "net/es/"),
    site_rule("block", "net/fr/"),
)
# Hosts that no site rule names: typical names of spam, gambling and adult sites.
HOST_RULES = tuple(host_rule("block", f"*{word}*") for word in (
    "spam", "cheap-", "-pills", "pharma", "viagra", "casino", "poker", "jackpot", "payday-loan", "porn", "xxx", "warez", "torrent"))


class GlobAutomaton:
    """Finds, for each text, the first of many globs that match it as a whole."""

    def __init__(self, globs: Sequence[str]):
        coded = [glob.encode() for glob in globs]
        size = 1 + sum(1 + len(glob) - glob.count(b"*") for glob in coded)  # the last bit stays free
        accepts, stays = np.zeros((2, 2, 256, size), dtype=bool)  # each for bytes of the host and of the path
        first, last = np.zeros((2, size), dtype=bool)
        self.owner = np.full(size, -1, dtype=np.int64)
        later = np.zeros(256, dtype=bool)
        later[0x80:0xC0] = True  # bytes that continue a character in UTF-8
        inside = np.arange(256) != ord("/")
        bit = -1
        for k, glob in enumerate(coded):
            bit += 1
            first[bit], self.owner[bit] = True, k
            for byte in glob:
                if byte == ord("*"):
                    stays[0, inside, bit] = stays[1, :, bit] = True
                    continue
                bit += 1
                self.owner[bit] = k
                if byte == ord("?"):
                    accepts[0, inside & ~later, bit] = accepts[1, ~later, bit] = stays[:, later, bit] = True
                else:
                    accepts[:, byte, bit] = True
            last[bit] = True
        self.accepts, self.stays, self.first, self.last = map(self._packed, (accepts, stays, first, last))

    @staticmethod
    def _packed(bits: np.ndarray) -> np.ndarray:
        """Bits in 64-bit words, the first bit lowest."""
        short = np.packbits(bits, axis=-1, bitorder="little")
        return np.pad(short, [(0, 0)] * (bits.ndim - 1) + [(0, -short.shape[-1] % 8)]).view("<u8").astype(U64)

    def first_match(self, texts: Sequence[str]) -> np.ndarray:
        """The number of the first matching glob for each text, -1 without one."""
        found = np.full(len(texts), -1)
        step = max(1, CELLS // len(self.first))
        for k in range(0, len(texts), step):
            found[k:k + step] = self._match([t.encode("utf-8", "surrogatepass") for t in texts[k:k + step]])
        return found

    def _match(self, texts: list[bytes]) -> np.ndarray:
        lengths = np.array([len(t) for t in texts])
        order = np.argsort(-lengths, kind="stable")  # the texts still being read are always the first ones
        starts = (np.cumsum(lengths) - lengths)[order]
        reading = np.searchsorted(-lengths[order], -np.arange(lengths.max()), side="left")
        raw = np.frombuffer(b"".join(texts), dtype=np.uint8)
        state, in_path = np.tile(self.first, (len(texts), 1)), np.zeros(len(texts), dtype=np.int64)
        for place, n in enumerate(reading):
            byte, now, part = raw[starts[:n] + place], state[:n], in_path[:n]
            moved = now << U64(1)
            moved[:, 1:] |= now[:, :-1] >> U64(63)
            state[:n] = (moved & self.accepts[part, byte]) | (now & self.stays[part, byte])
            part |= byte == ord("/")
        ended = state & self.last
        found, hit = np.full(len(texts), -1), np.flatnonzero(ended.any(axis=1))
        word = (ended[hit] != 0).argmax(axis=1)
        lowest = ended[hit, word] & (~ended[hit, word] + U64(1))
        found[order[hit]] = self.owner[word * 64 + np.log2(lowest.astype(float)).astype(np.int64)]
        return found


def url_host(url: Column) -> Column:
    """The part after the first ``://`` up to ``/``, ``?`` or ``#``, A-Z in lower case; empty without one."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    """The part after the host up to ``?`` or ``#``; empty without a host."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def judge_urls(pages: DataFrame, site_rules: Sequence[Rule] = SITE_RULES, host_rules: Sequence[Rule] = HOST_RULES, default: str = "allow") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` (name of the site rule that decides, else null) and ``verdict``.

    The site rule with the longest name wins, the earlier one of equally long
    names.  A URL that fits none is judged by the first host rule that it fits,
    and gets ``default`` without one.  A null URL, or one without ``://``, has an
    empty host and path.  Every row stays, repeated ones too; columns of ``pages``
    that have the name of a result are replaced.
    """
    rules = [*sorted(site_rules, key=lambda r: -len(r.name)), *host_rules]
    owners = np.array([k for k, r in enumerate(rules) for _ in r.globs] + [-1])
    automaton = GlobAutomaton([glob for r in rules for glob in r.globs])

    @F.pandas_udf("int")
    def deciding(urls: pd.Series) -> pd.Series:
        return pd.Series(owners[automaton.first_match(urls.tolist())])

    kept = [c for c in pages.columns if c.lower() not in ("host", "path", "rule", "verdict")]
    read = pages.select(*kept, url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    found = read.withColumn("rule", deciding(F.concat("host", "path")))
    names, verdicts = ([F.lit(x).cast("string") for x in column] for column in ([r.name for r in rules], [r.verdict for r in rules]))
    return found.select(*kept, "host", "path", F.get(F.array(*names), F.col("rule")).alias("rule"),
                        F.coalesce(F.get(F.array(*verdicts), F.col("rule")), F.lit(default)).alias("verdict"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Judge the URL of every row of the ``pages`` table."""
    return judge_urls(spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url")).select("page_id", "host", "path", "rule", "verdict")
