"""Words and their hashes.

A word is a run of characters other than ASCII white space (space, tab, line
feed, vertical tab, form feed, carriage return), the set on which both
``bytes.split`` and :data:`WORD` agree.
"""

from __future__ import annotations

import numpy as np
from xxhash import xxh3_64_intdigest

#: The same words for Spark's regular expressions.
WORD = r"[^\x20\x09-\x0D]+"

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))


def words(text: str | None) -> list[bytes]:
    return text.encode("utf-8", "surrogatepass").split() if text else []


def word_hashes(found: list[bytes]) -> np.ndarray:
    """One 64-bit hash for each word, equal on every machine."""
    return np.fromiter(map(xxh3_64_intdigest, found), np.uint64, len(found))


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that their order looks random."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


class Rolling:
    """Hashes of word sequences inside one text, each in constant time.

    Prefix sums of ``hash * base ** position`` modulo 2**64 give any stretch;
    the inverse of the odd base makes the result independent of its place.
    """

    def __init__(self, hashes: np.ndarray):
        n = len(hashes)
        self.sums = np.zeros(n + 1, np.uint64)
        np.cumsum(hashes * _powers(_BASE, n), dtype=np.uint64, out=self.sums[1:])
        self.back = _powers(_BASE_INVERSE, n + 1)

    def between(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mixed((self.sums[end] - self.sums[start]) * self.back[start])

    def every(self, length: int) -> np.ndarray:
        """The hash of each run of ``length`` words, by its first word."""
        n = max(0, len(self.sums) - length)
        return mixed((self.sums[length:] - self.sums[:n]) * self.back[:n])
