"""Hashes of runs of array elements, as column expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body uses it.

    A plain column may be computed anew for each array element when it appears
    inside a lambda function; a lambda's own argument never is.
    """
    return F.get(F.transform(F.array(value), body), F.lit(0))


def run_hashes(hashes: Column, width: int) -> Column:
    """A 64-bit hash of every run of ``width`` neighbours; a shorter array has none.

    Runs of 2, 4, 8 ... elements are hashed from two runs of half their length,
    and the wanted width from those, so that a longer run costs few steps.
    """
    def parts(known: dict[int, Column], size: int) -> Column:
        if size * 2 <= width:
            half = known[size]
            double = F.transform(half, lambda x, k: F.xxhash64(x, F.get(half, k + size)))
            return let(double, lambda found: parts(known | {size * 2: found}, size * 2))
        pieces, offset = [], 0
        for length in sorted(known, reverse=True):
            if width & length:
                pieces.append((known[length], offset))
                offset += length
        starts = F.slice(pieces[0][0], F.lit(1), F.greatest(F.size(known[1]) - (width - 1), F.lit(0)))
        return F.transform(starts, lambda x, k: F.xxhash64(x, *[F.get(piece, k + at) for piece, at in pieces[1:]]))

    return let(hashes, lambda first: parts({1: first}, 1))
