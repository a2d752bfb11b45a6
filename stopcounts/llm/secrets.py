"""Secrets in text: fixed patterns, and a conditional random field for the rest.

The patterns find assignments to names such as ``password``, access keys and
long hexadecimal strings.  A linear-chain conditional random field then tags
tokens as the beginning, inside or outside of a secret, from their shape, their
neighbours and the text around, so that secrets without a known form are found
too.  It learns from the patterns' own finds in a bounded sample of documents,
and from made-up secrets put into these texts: assignments, bearer tokens, codes
with a prefix, passwords in addresses, and harmless text that looks like them.

Only runs of eight characters or more without a space can belong to a secret.
A text is read in full, but decoded only where a run holds a digit, follows a
word such as ``key``, or is long and of mixed case or punctuated.
"""

from __future__ import annotations

import hashlib
import random
import re
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stopcounts.llm.storage import in_small_batches

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{32,}")
KINDS = ("assign", "access", "hex", "tagged")

SAMPLE = 500  # documents with digits that the model learns from
MADE_UP = 3
FEATURES = 1 << 11
WIDTH = 11  # features of a token
OUTSIDE, BEGIN, INSIDE = range(3)

_DIGIT = re.compile(r"[0-9]")
_SPACE = re.compile(r"\s")
_TOKEN = re.compile(r"[A-Za-z0-9]+|[^\sA-Za-z0-9]")
_KEY_WORDS = ("pass", "secret", "token", "key", "auth", "cred", "bearer", "akia")
# whole words, also as parts of names such as authKey and db_pass, but not in keyboard or author
_KEY = re.compile(
    r"(?:(?<![A-Za-z])|(?=[A-Z][a-z]))(?i:pass(?:word|wd|phrase|code)?|secret|token|(?:api)?key|auth(?:orization)?|cred(?:ential)?|bearer|akia)s?"
    r"(?:(?![A-Za-z])|(?<=[a-z])(?=[A-Z]))", re.A)
_LOGIN = re.compile(r"://[^\s/:@]*:([^\s/@]+)@")  # what stands between a user's name and the host
_PREFIX = re.compile(r"[\"'(]?[a-z]{2,6}[_-]")
_LONG = re.compile(r"(?<!\S)\S{16,}")
_MIXED = re.compile(r"[a-z][A-Z]|[A-Za-z][!-/:-@\[-`{-~]+[A-Za-z]")
_CONTEXT = 40  # characters read on either side of a run, for its neighbours


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of all pattern matches, in order."""
    spans = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    spans += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if len(m[0]) >= 16]
    spans += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(spans)


def _runs_with_digits(text: str):
    at = 0
    while digit := _DIGIT.search(text, at):
        begin = max(text.rfind(c, at, digit.start()) for c in " \n\t\r") + 1 or at
        space = _SPACE.search(text, digit.end())
        at = space.end() if space else len(text)
        end = space.start() if space else len(text)
        if end - begin >= 8:
            yield begin, end


def _after_key_words(text: str):
    lower = text.lower()
    if any(word in lower for word in _KEY_WORDS):
        end = 0
        for key in _KEY.finditer(text):
            if key.end() + _CONTEXT > end:
                space = _SPACE.search(text, key.end() + _CONTEXT)
                end = space.start() if space else len(text)
            yield key.start(), end


def stretches(text: str):
    """(start, end) of the parts that may hold a secret, with neighbours less than a context apart joined."""
    parts = [*_runs_with_digits(text), *_after_key_words(text), *(m.span() for m in _LONG.finditer(text) if _MIXED.search(m[0]))]
    found = None
    for begin, end in sorted(parts):
        if found and begin - found[1] <= _CONTEXT:
            found = (found[0], max(found[1], end))
        else:
            if found:
                yield found
            found = (begin, end)
    if found:
        yield found


def _shape(token: str) -> str:
    kind = "".join(c for c, has in (("a", re.search("[a-z]", token)), ("A", re.search("[A-Z]", token)), ("0", _DIGIT.search(token))) if has)
    return kind or token


def _feature(text: str) -> int:
    return int.from_bytes(hashlib.blake2b(text.encode("utf-8", "replace"), digest_size=4).digest(), "little") % FEATURES


_features: dict[str, int] = {}


def _number(name: str) -> int:
    if name not in _features:
        if len(_features) > 100_000:
            _features.clear()
        _features[name] = _feature(name)
    return _features[name]


def tokens_of(text: str, begin: int, end: int, about: str) -> tuple[list[tuple[int, int]], np.ndarray, np.ndarray]:
    """Places, feature numbers and candidacy of the tokens of a stretch and its neighbourhood."""
    first, last = max(0, begin - _CONTEXT), min(len(text), end + _CONTEXT)
    found = [(m.start() + first, m.end() + first, m[0]) for m in _TOKEN.finditer(text[first:last])]
    shapes = [_shape(t) for _, _, t in found]
    rows, possible = [], []
    run, runs, starts = -1, [], []
    for k, (a, b, _) in enumerate(found):
        if k == 0 or found[k - 1][1] != a:
            run += 1
            starts.append(k)
        runs.append(run)
    lengths = np.bincount(runs, weights=[b - a for a, b, _ in found]) if found else np.empty(0)
    logins = [(m.start(1) + first, m.end(1) + first) for m in _LOGIN.finditer(text[first:last])]
    mixed = [0] * (run + 1)  # the longest token of letters and digits in each run
    for k, (a, b, _) in enumerate(found):
        if "0" in shapes[k] and len(shapes[k]) > 1:
            mixed[runs[k]] = max(mixed[runs[k]], b - a)
    prefixed = [bool(_PREFIX.match(text, found[k][0])) for k in starts]
    key = sign = -100  # the last key word and the last sign of an assignment
    for k, (a, b, token) in enumerate(found):
        before, after = shapes[k - 1] if k else "^", shapes[k + 1] if k + 1 < len(found) else "$"
        start = starts[runs[k]]
        named, assigned = key >= start - 5, sign > key and sign >= start - 2
        quoted = found[start][2] in "\"'" or (assigned and sign + 1 < k and found[sign + 1][2] in "\"'")
        size = min(len(token).bit_length(), 7)
        variety = min(len(set(token)), 16) // 3
        rows.append([_number(x) for x in (
            f"shape {shapes[k]}", f"size {shapes[k]} {size}", f"variety {shapes[k]} {variety}", f"before {before}", f"after {after}",
            f"pair {before} {shapes[k]} {size}", f"named {named} {size}", f"text {about} {shapes[k]} {size}", f"given {named} {assigned} {quoted}",
            f"run {prefixed[runs[k]]} {min(mixed[runs[k]] // 4, 5)} {named}", f"login {any(x <= a and b <= y for x, y in logins)} {k == start}")])
        possible.append(lengths[runs[k]] >= 8 and begin <= a and b <= end)
        if _KEY.search(token) and not (named and assigned):
            key = k
        elif token in "=:" and not (named and assigned):
            sign = k
    return [(a, b) for a, b, _ in found], np.array(rows, dtype=np.int64).reshape(-1, WIDTH), np.array(possible, dtype=bool)


def _about(text: str) -> str:
    """What the whole text looks like: prose or code."""
    marks = text.count("=") + text.count(";") + text.count("{")
    return "code" if marks * 40 > len(text) else "prose"


def cut_chain(features: np.ndarray, possible: np.ndarray, tags: np.ndarray, size: int = 32):
    """Parts of about ``size`` tokens; a part ends only before a token outside of secrets, so that none is torn."""
    begin = 0
    while begin < len(tags):
        end = begin + size
        while end < len(tags) and tags[end] != OUTSIDE:
            end += 1
        yield features[begin:end], possible[begin:end], tags[begin:end]
        begin = end


class SecretTagger:
    """A linear-chain conditional random field over three tags."""

    def __init__(self):
        self.weights = np.zeros((FEATURES, 3))
        self.moves = np.zeros((3, 3))
        self.moves[OUTSIDE, INSIDE] = -1e4  # a secret starts with its beginning
        self.trained = False

    def _scores(self, features: np.ndarray, possible: np.ndarray) -> np.ndarray:
        scores = self.weights[features].sum(axis=-2)
        scores[~possible, 1:] = -1e4
        return scores

    def decode(self, features: np.ndarray, possible: np.ndarray) -> np.ndarray:
        """The likeliest tags (Viterbi)."""
        scores = self._scores(features, possible)
        best, back = scores[0] + np.array([0, 0, -1e4]), np.zeros(scores.shape, dtype=np.int64)
        for k in range(1, len(scores)):
            steps = best[:, None] + self.moves
            back[k] = steps.argmax(axis=0)
            best = steps.max(axis=0) + scores[k]
        tags = [int(best.argmax())]
        for k in range(len(scores) - 1, 0, -1):
            tags.append(int(back[k][tags[-1]]))
        return np.array(tags[::-1])

    def train(self, chains: list[tuple[np.ndarray, np.ndarray, np.ndarray]], rounds: int = 80, rate: float = 0.5) -> None:
        """Maximum likelihood by gradient ascent, all chains at once; each is (features, possible, tags)."""
        if not chains:
            return
        parts = [part for chain in chains for part in cut_chain(*chain)]
        count, longest = len(parts), max(len(p[0]) for p in parts)
        features = np.zeros((count, longest, WIDTH), dtype=np.int64)
        possible, real = np.zeros((count, longest), dtype=bool), np.zeros((count, longest), dtype=bool)
        tags = np.zeros((count, longest), dtype=np.int64)
        for k, (f, p, t) in enumerate(parts):
            features[k, :len(f)], possible[k, :len(f)], tags[k, :len(f)], real[k, :len(f)] = f, p, t, True
        truth = np.eye(3)[tags] * real[..., None]
        pairs = (real[:, 1:] * 1.0)[..., None, None] * truth[:, :-1, :, None] * truth[:, 1:, None, :]
        squares, move_squares = np.full((FEATURES, 3), 1e-3), np.full((3, 3), 1e-3)
        for _ in range(rounds):
            scores = self._scores(features, possible)
            scores[~real] = 0
            ahead, behind = np.zeros_like(scores), np.zeros_like(scores)
            ahead[:, 0] = scores[:, 0] + np.array([0, 0, -1e4])
            for k in range(1, longest):
                step = np.logaddexp.reduce(ahead[:, k - 1, :, None] + self.moves, axis=1) + scores[:, k]
                ahead[:, k] = np.where(real[:, k, None], step, ahead[:, k - 1])
            for k in range(longest - 2, -1, -1):
                step = np.logaddexp.reduce(self.moves + (scores[:, k + 1] + behind[:, k + 1])[:, None, :], axis=2)
                behind[:, k] = np.where(real[:, k + 1, None], step, 0)
            whole = np.logaddexp.reduce(ahead[:, -1], axis=1)
            chance = np.exp(ahead + behind - whole[:, None, None]) * real[..., None]
            both = np.exp(ahead[:, :-1, :, None] + self.moves + (scores + behind)[:, 1:, None, :] - whole[:, None, None, None]) * real[:, 1:, None, None]
            error = np.repeat((truth - chance).reshape(-1, 3), WIDTH, axis=0)
            slope = np.column_stack([np.bincount(features.reshape(-1), error[:, tag], FEATURES) for tag in range(3)])
            slope = slope / count - 1e-4 * self.weights
            move = (pairs - both).sum(axis=(0, 1)) / count
            squares += slope**2
            move_squares += move**2
            self.weights += rate * slope / np.sqrt(squares)
            self.moves += rate * move / np.sqrt(move_squares) * (self.moves > -1e3)
        self.trained = True

    def spans(self, text: str) -> list[tuple[int, int]]:
        """Places of the secrets that the tags mark."""
        found = []
        if not self.trained:
            return found
        about = None
        for begin, end in stretches(text):
            about = about or _about(text)
            places, features, possible = tokens_of(text, begin, end, about)
            if possible.any():
                tags = self.decode(features, possible)
                for (a, b), tag in zip(places, tags):
                    if tag == BEGIN:
                        found.append((a, b))
                    elif tag == INSIDE:
                        found[-1] = (found[-1][0], b)
        return sorted(set(found))


_NAMES = ("key", "API-KEY", "auth", "authKey", "credentials", "access_key", "PASSPHRASE", "db_pass", "private-key", "bearer")
_OTHER_NAMES = (
    "title", "class", "href", "name", "path", "label", "id", "version", "date", "font-family", "author", "keyboard", "passenger", "monkey", "authority", "compass")
_LETTERS = "abcdefghijkmnpqrstuvwxyzABCDEFGHJKLMNPQRSTUVWXYZ"
_CODE = _LETTERS + "0123456789" * 2


def _made_up(text: str, seed: int) -> tuple[str, list[tuple[int, int]]]:
    """A piece of ``text`` with a made-up secret or a harmless look-alike in it, and the secret's place."""
    pick = random.Random(seed)
    words = re.findall(r"[A-Za-z]{3,9}", text[:2000], re.A) or ["word"]

    def some(letters: str, least: int, most: int) -> str:
        return "".join(pick.choices(letters, k=pick.randint(least, most)))

    def slug(least: int = 2) -> str:
        return pick.choice("-_.").join(pick.choices(words, k=pick.randint(least, 5)))

    def host() -> str:
        return f"{pick.choice(words)}.{pick.choice(words)}.{pick.choice(('com', 'org', 'internal'))}".lower()

    value = pick.choice((
        lambda: slug(3).lower(), lambda: some(_LETTERS, 12, 40), lambda: some(_CODE + "+/!$", 10, 40), lambda: some("0123456789abcdef", 16, 31)))()
    sign, quote = pick.choice((" = ", "=", ": ", ":")), pick.choice(("\"", "'", ""))
    secret = pick.random() < 0.6
    if secret:
        lead, value, end = pick.choice((
            *[(pick.choice(_NAMES) + sign + quote, value, quote)] * 3,
            (pick.choice(("Authorization: Bearer ", "bearer ", "Bearer ")), ".".join(some(_CODE + "_-", 12, 40) for _ in range(pick.randint(1, 3))), ""),
            (pick.choice(("", "use ", quote)), some(_LETTERS[:24], 2, 5) + pick.choice("_-") + pick.choice(("", some("0123456789", 9, 12) + "-")) + some(_CODE, 16, 40), ""),
            (f"{pick.choice(words).lower()}://{pick.choice(words).lower()}:", pick.choice((slug(), some(_CODE + "!$-", 8, 24))), f"@{host()}/{pick.choice(words)}")))
    else:
        lead, value, end = pick.choice((
            *[(pick.choice(_OTHER_NAMES) + sign + quote, pick.choice((value, slug(), slug().title())), quote)] * 3,
            (pick.choice(_NAMES) + sign, f"{pick.choice(words)}_{pick.choice(words)}({pick.choice(words)})", ""),
            (pick.choice(_NAMES) + " ", slug().replace(".", "-"), ""),
            (pick.choice(("http", "https")) + "://", f"{host()}{pick.choice(('', ':8080', ':443'))}/{slug()}/{some('0123456789', 1, 8)}", ""),
            ("", f"{slug()}{pick.choice('-_')}{some('0123456789', 1, 8)}{pick.choice(('', '.txt', '.html'))}", ""),
            ("", f"{pick.choice(words)}{some('0123456789', 1, 4)}@{host()}", "")))
    at = text.find(" ", pick.randint(0, max(0, len(text) - 200))) + 1
    before, after = text[max(0, at - 60):at], text[at:at + 60]
    start = len(before) + len(lead)
    return f"{before}{lead}{value}{end} {after}", [(start, start + len(value))] if secret else []


def train_tagger(texts: list[str]) -> SecretTagger:
    """Learn from what the patterns find in ``texts``, and from ``MADE_UP`` pieces with made-up secrets or look-alikes of each."""
    chains = []

    def learn(text: str, more: list[tuple[int, int]], about: str) -> None:
        known = [(m.start(2), m.end(2)) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
        known += [(a, b) for a, kind, b in pattern_spans(text) if kind > 0]
        for begin, end in stretches(text):
            places, features, possible = tokens_of(text, begin, end, about)
            tags = np.zeros(len(places), dtype=np.int64)
            for a, b in known + more:
                inside = [k for k, (x, y) in enumerate(places) if x >= a and y <= b and possible[k]]
                if inside:
                    tags[inside] = INSIDE
                    tags[inside[0]] = BEGIN
            chains.append((features, possible, tags))

    for k, text in enumerate(texts):
        learn(text, [], _about(text))
        for seed in range(MADE_UP * k, MADE_UP * (k + 1)):
            learn(*_made_up(text, seed), ("prose", "code")[seed % 2])
    tagger = SecretTagger()
    tagger.train(chains)
    return tagger


def all_spans(text: str, tagger: SecretTagger) -> list[tuple[int, int, int]]:
    """Pattern spans, and tagged spans that none of them touches, in order."""
    base = pattern_spans(text)
    more = [(a, 3, b) for a, b in tagger.spans(text) if b - a >= 8 and all(b <= x or a >= y for x, _, y in base)]
    return sorted(base + more)


def train_on_documents(docs: DataFrame, sample: int = SAMPLE) -> SecretTagger:
    """Learn from the ``sample`` texts with a longer number or code that hash lowest.

    Only hashes are compared; the driver then fetches the chosen texts, each once.
    """
    rows = docs.where(F.col("text").rlike("[0-9]{4}|[a-z][0-9]")).select("text", F.xxhash64("text").alias("hash"))
    lowest = [r["hash"] for r in rows.select("hash").distinct().orderBy("hash").limit(sample).collect()]
    if not lowest:
        return train_tagger([])
    chosen = rows.where(F.col("hash") <= lowest[-1]).groupBy("hash").agg(F.min("text").alias("text"))
    return train_tagger([r["text"] for r in chosen.orderBy("hash").collect()])


def _joined(spans) -> str:
    return ",".join(f"{KINDS[kind]}:{a}:{b}" for a, kind, b in spans)


def _scan(frames, tagger: SecretTagger):
    for frame in frames:
        rows = []
        for text in frame["text"]:
            spans = all_spans(text or "", tagger)
            base = [s for s in spans if s[1] < 3]
            rows.append([sum(s[1] == k for s in base) for k in range(3)] + [_joined(base), _joined(spans)])
        yield pd.concat([frame[["doc_id"]].reset_index(drop=True), pd.DataFrame(rows, columns=["n_assign", "n_access", "n_hex", "base", "spans"])], axis=1)


def find_secrets(docs: DataFrame, tagger: SecretTagger) -> DataFrame:
    """Per row: how often each pattern matches, the ``base`` spans of the patterns and all ``spans``.

    Spans are ``kind:start:end`` in characters, end exclusive.  A null text is empty.
    """
    key = docs.schema["doc_id"].dataType.simpleString()
    return in_small_batches(docs).select("doc_id", "text").mapInPandas(
        partial(_scan, tagger=tagger), f"doc_id {key}, n_assign long, n_access long, n_hex long, base string, spans string")


def _redact(batches, tagger: SecretTagger, mark: str):
    def clean(text):
        if text is None:
            return None
        parts, at = [], 0
        for a, _, b in all_spans(text, tagger):
            if a >= at:
                parts += [text[at:a], mark]
            at = max(at, b)
        return "".join(parts) + text[at:] if parts else text

    for batch in batches:
        text = batch.schema.get_field_index("text")
        cleaned = pa.array([clean(t) for t in batch.column(text).to_pylist()], batch.schema.field(text).type)
        yield batch.set_column(text, batch.schema.field(text), cleaned)


def redact_secrets(docs: DataFrame, tagger: SecretTagger, mark: str = "[secret]") -> DataFrame:
    """``docs``, columns unchanged, with ``mark`` in place of every secret in ``text``."""
    return in_small_batches(docs).mapInArrow(partial(_redact, tagger=tagger, mark=mark), docs.schema)


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Scan every whole text of the ``documents`` table."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return find_secrets(docs, train_on_documents(docs)).select(
        "doc_id", "n_assign", "n_access", "n_hex", F.sha2("base", 256).alias("base_sha256"), "spans")
