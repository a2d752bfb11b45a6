"""Token ids of whole texts from a ``tokenizers`` file, remembering words already seen.

A byte-pair vocabulary never joins characters across a space that has a
non-space on either side, so a text can be encoded word by word.  Most words of
a corpus repeat, and a remembered word costs a dictionary lookup.  Texts where
that rule does not hold (double spaces, unusual blanks, the vocabulary's added
tokens such as an end mark) go to the library whole.
"""

from __future__ import annotations

import json
import os
import unicodedata

import numpy as np
import regex
from tokenizers import Tokenizer

# The split pattern that byte-level vocabularies of this kind apply when their file names none.
BYTE_LEVEL_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
REMEMBERED_WORDS = 500_000
_ID = np.dtype("<u4")


class _WholeText(Exception):
    """The text must be encoded in one piece."""


def _byte_letters() -> dict[int, str]:
    """The printable character that byte-level vocabularies use for each byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = (b for b in range(256) if b not in plain)
    return {b: chr(b) for b in plain} | {b: chr(256 + k) for k, b in enumerate(rest)}


class _Words(dict):
    """Ids of each word as bytes, computed when first asked for."""

    def __init__(self, encode):
        self.encode = encode

    def __missing__(self, word: str) -> bytes:
        ids = self.encode(word)
        if len(word) <= 64:
            if len(self) >= REMEMBERED_WORDS:
                self.clear()
            self[word] = ids
        return ids


class TextEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids, equal to the library's own."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            config = json.load(file)
        self.whole = Tokenizer.from_file(path)
        self.added = [x["content"] for x in config.get("added_tokens") or []]
        self.model = self.whole.model
        self.folds = config["normalizer"] is not None  # lower case, white space dropped
        steps = (config["pre_tokenizer"] or {}).get("pretokenizers", [])
        patterns = [x["pattern"]["Regex"] for x in steps if x["type"] == "Split"]
        self.pattern = regex.compile(patterns[0] if patterns else BYTE_LEVEL_PATTERN)
        self.letters = str.maketrans({chr(b): c for b, c in _byte_letters().items()})
        self.pieces = _Words(self._piece)
        self.words = _Words(self._plain_word if self.folds else self._spaced_word)

    def _piece(self, piece: str) -> bytes:
        shown = piece.encode().decode("latin-1").translate(self.letters)
        return np.array([x.id for x in self.model.tokenize(shown)], dtype=_ID).tobytes()

    def _split(self, text: str) -> bytes:
        return b"".join(map(self.pieces.__getitem__, self.pattern.findall(text)))

    def _plain_word(self, word: str) -> bytes:
        if word and max(word) >= "\u0250":  # case and composition beyond Latin letters are left to the library
            return self._library(word)
        return self._split(unicodedata.normalize("NFC", word).lower())

    def _spaced_word(self, word: str) -> bytes:
        if not word or word[0].isspace() or word[-1].isspace():
            raise _WholeText
        return self._split(" " + word)

    def _library(self, text: str) -> bytes:
        return np.array(self.whole.encode(text, add_special_tokens=False).ids, dtype=_ID).tobytes()

    def encode(self, text: str | None) -> bytes:
        if not text:
            return b""
        if any(token in text for token in self.added):
            return self._library(text)
        words = text.split(" ")
        try:
            if self.folds:
                return b"".join(map(self.words.__getitem__, words))
            if not words[0] or words[0][-1].isspace():
                raise _WholeText
            return self._split(words[0]) + b"".join(map(self.words.__getitem__, words[1:]))
        except _WholeText:
            return self._library(text)


_encoders: dict[str, TextEncoder] = {}


def encoder(path: str) -> TextEncoder:
    """One encoder for each file and Python worker, kept between tasks."""
    if path not in _encoders:
        _encoders[path] = TextEncoder(path)
    return _encoders[path]


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """A vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
