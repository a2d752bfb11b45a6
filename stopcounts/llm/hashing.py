"""Vectorised 64-bit hashes of bytes, words and word shingles (numpy).

All arithmetic is modulo 2**64 and depends on the text alone, so every task of
every run gives the same hash to the same content.
"""

from __future__ import annotations

import numpy as np

U64 = np.uint64


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that all their bits depend on all input bits."""
    x = (x ^ (x >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U64(27))) * U64(0x94D049BB133111EB)
    return x ^ (x >> U64(31))


BYTE_CODES = mix(np.arange(1, 257, dtype=U64) * U64(0x9E3779B97F4A7C15))
BASE = U64(0x9E3779B97F4A7C15)
INVERSE_BASE = U64(pow(int(BASE), -1, 2**64))
_PLACES = mix(np.arange(1, 65, dtype=U64) * U64(0xD1342543DE82EF95)) | U64(1)
_powers = {BASE: np.ones(1, dtype=U64), INVERSE_BASE: np.ones(1, dtype=U64)}


def powers(n: int, base=BASE) -> np.ndarray:
    """``base ** 0 .. base ** (n - 1)``; the table grows to the longest request."""
    table = _powers[base]
    if len(table) < n:
        table = np.full(1 << max(12, (n - 1).bit_length()), base, dtype=U64)
        table[0] = 1
        table = _powers[base] = np.cumprod(table, dtype=U64)
    return table[:n]


def word_hashes(text: str) -> np.ndarray:
    """One hash per word, a word being a run without space, tab or line-break characters.

    A-Z count as a-z; every other character counts as it is.
    """
    raw = np.frombuffer(text.encode("utf-8", "surrogatepass"), dtype=np.uint8)
    if not len(raw):
        return np.empty(0, dtype=U64)
    raw = raw + ((raw >= 65) & (raw <= 90)).astype(np.uint8) * np.uint8(32)
    space = (raw == 32) | ((raw >= 9) & (raw <= 13))
    starts = np.flatnonzero(~space & np.concatenate([[True], space[:-1]]))
    if not len(starts):
        return np.empty(0, dtype=U64)
    lengths = np.diff(np.append(starts, len(raw)))
    place = np.arange(starts[0], len(raw)) - np.repeat(starts, lengths)
    codes = BYTE_CODES[raw[starts[0]:]] * powers(int(lengths.max()))[place]
    codes[space[starts[0]:]] = 0
    return mix(np.add.reduceat(codes, starts - starts[0]))


def shingles(words: np.ndarray, width: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``width`` words; a shorter text is one run."""
    if not len(words):
        return words
    width = min(width, len(words))
    count = len(words) - width + 1
    total = np.full(count, width, dtype=U64)
    for k in range(width):
        total += words[k:k + count] * _PLACES[k]
    return np.unique(mix(total))


def set_digest(hashes: np.ndarray) -> int:
    """A signed 64-bit digest of a set of hashes, the same in any order."""
    return int(np.add.reduce(mix(hashes ^ U64(0xA5A5A5A5A5A5A5A5)), dtype=U64).astype(np.int64))
