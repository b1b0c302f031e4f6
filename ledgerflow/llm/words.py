"""Hashes of words and of runs of words, computed for a whole text at once."""

from __future__ import annotations

from functools import lru_cache

import numpy as np
from xxhash import xxh3_64_intdigest

BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 2**64)


def split_words(text: str | None) -> list[bytes]:
    """The words of a text between ASCII white space, in UTF-8; NULL has none."""
    return (text or "").encode("utf-8", "surrogatepass").split()


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


@lru_cache(maxsize=2)
def powers(base: int, size: int) -> np.ndarray:
    """``base`` to the powers 0 to ``size`` - 1 modulo 2**64."""
    factors = np.full(size, base, np.uint64)
    factors[0] = 1
    return np.multiply.accumulate(factors)


def run_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """One 64-bit hash for each run of ``length`` consecutive words, by where it starts.

    Differences of running sums give all polynomials at once; dividing by the
    power of the start makes equal runs hash alike wherever they stand.
    """
    n = len(hashes)
    if n < length:
        return np.zeros(0, np.uint64)
    size = 1 << max(12, n.bit_length())
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(hashes * powers(BASE, size)[:n], out=sums[1:])
    mixed = (sums[length:] - sums[:-length]) * powers(INVERSE, size)[: n - length + 1]
    return (mixed ^ (mixed >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
