"""Document fingerprints that add up: a homomorphic hash of the multiset of paragraphs.

A paragraph is a line, and a line ends after each sentence too. Every paragraph
is hashed to a wide vector, and a document's fingerprint is the sum of these vectors,
each number modulo a power of two. The order of paragraphs doesn't matter, and one
is inserted or deleted by adding or subtracting its vector, without the text.

The first three numbers are the paragraph count and two sums of 62-bit hashes,
which tell different multisets apart. The others hold 63 counters of 20 bits, each of
which counts the paragraphs whose hash has a certain bit. The counters of two
documents differ the more, the more paragraphs only one of them has.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

_SUM = 2**62 - 1
_BITS = 1 | 1 << 21 | 1 << 42
_TOPS = _BITS << 20
_COUNTER = 2**20


def _total(values: Column, pick, keep: int) -> Column:
    keep = F.lit(keep).cast("long")
    return F.aggregate(values, F.lit(0).cast("long"), lambda total, v: (total + pick(v)).bitwiseAND(keep))


def paragraphs(text: Column) -> Column:
    """The paragraphs of a text without surrounding spaces; none for a null or blank text."""
    parts = F.split(F.coalesce(text, F.lit("")), r"\n|(?<=[.!?])\s")
    return F.filter(F.transform(parts, F.trim), lambda p: p != "")


def fingerprint(found: Column) -> Column:
    """The fingerprint (24 longs) of an array of paragraphs."""
    pairs = F.transform(found, lambda p: F.struct(F.xxhash64(p).alias("a"), F.xxhash64(p, F.lit(1)).alias("b")))

    def numbers(pairs: Column) -> Column:
        whole = [_total(pairs, lambda v, c=c: v[c].bitwiseAND(F.lit(_SUM).cast("long")), _SUM) for c in "ab"]
        bits = [_total(pairs, lambda v, k=k: F.shiftright(v["b"], k).bitwiseAND(F.lit(_BITS).cast("long")), ~_TOPS & 2**63 - 1) for k in range(21)]
        return F.array(F.size(pairs).cast("long"), *whole, *bits)

    return F.transform(F.array(pairs), numbers)[0]  # as an element, the hashes are computed once for all sums


def _numbers(a: Column, b: Column, sums, counters) -> Column:
    return F.transform(F.arrays_zip(a.alias("a"), b.alias("b")), lambda v, i: F.when(i < 3, sums(v["a"], v["b"])).otherwise(counters(v["a"], v["b"])))


def insert(a: Column, b: Column) -> Column:
    """The fingerprint of a document with the paragraphs of both."""
    keep = F.lit(~_TOPS & 2**63 - 1).cast("long")
    return _numbers(a, b, lambda x, y: (x + y).bitwiseAND(F.lit(_SUM).cast("long")), lambda x, y: (x + y).bitwiseAND(keep))


def delete(a: Column, b: Column) -> Column:
    """The fingerprint of ``a`` without the paragraphs of ``b``."""
    keep, tops = F.lit(~_TOPS & 2**63 - 1).cast("long"), F.lit(_TOPS).cast("long")
    less = F.lit(_SUM).cast("long")
    return _numbers(a, b, lambda x, y: (x + (less - y) + 1).bitwiseAND(less), lambda x, y: (x.bitwiseOR(tops) - y).bitwiseAND(keep))


def likeness(a: Column, b: Column) -> Column:
    """Estimate from two fingerprints the share of paragraphs, 0 to 1, that both documents have.

    With a sign for each bit instead of 0 and 1, the squared difference of two
    counters is on average the number of paragraphs that only one document has. One that
    it has m times counts m * m times there, so documents that differ in an often repeated
    paragraph look less alike than they are. Two documents without paragraphs are alike.
    """
    more = a[0] - b[0]

    def square(x: Column, y: Column, k: int) -> Column:
        low = lambda v: F.shiftright(v, 21 * k).bitwiseAND(F.lit(_COUNTER - 1).cast("long"))
        return F.pow(2 * (low(x) - low(y)) - more, F.lit(2))

    pairs = F.arrays_zip(F.slice(a, 4, 21).alias("a"), F.slice(b, 4, 21).alias("b"))
    squares = F.transform(pairs, lambda v: reduce(lambda x, y: x + y, [square(v["a"], v["b"], k) for k in range(3)]))
    only = F.aggregate(squares, F.lit(0.0), lambda total, v: total + v) / 63
    both = a[0] + b[0]
    return F.when(both == 0, 1.0).otherwise(F.greatest(F.lit(0.0), (both - only) / (both + only)))


def as_text(a: Column) -> Column:
    """The fingerprint as hexadecimal digits."""
    return F.array_join(F.transform(a, lambda v: F.lower(F.hex(v))), ".")
