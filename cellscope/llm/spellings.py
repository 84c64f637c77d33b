"""Spelling variants among the words of a corpus, found by products of letter counts.

Two words one edit apart differ in few letters: the squared distance of their letter
counts is 1 after an insertion or deletion and 2 after a replacement. The product of two
blocks of letter counts (a Gram matrix) gives all squared distances between them at once.

Blocks hold words of one length that also agree in how many of their letters fall into
each of five groups. An edit changes the length and those counts by one at most, so a
block meets only itself and adjacent ones. Pairs at a squared distance of two or less are
then compared letter by letter.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .stages import stage

#: Groups with about the same share of letters in European texts; all others are the fifth.
LETTER_GROUPS = ("es", "trd", "anl", "oicu")

_LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 0xC0 else 32 for c in range(256))
_ROWS = 32  # pairs of blocks whose letters are counted together


def letter_runs(text: str | None) -> list[bytes]:
    """The runs of Latin letters (A to Z and U+00C0 to U+00FF) in Latin-1, A to Z lower-cased."""
    return text.encode("latin-1", "replace").translate(_LETTERS).split() if text else []


def _count(least_length: int):
    def rows(found: Counter) -> pa.RecordBatch:
        return pa.record_batch({"word": pa.array([w.decode("latin-1") for w in found], pa.string()), "n": pa.array(found.values(), pa.int64())})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter = Counter()
        for batch in batches:
            for text in batch["text"]:
                total.update([w for w in letter_runs(text.as_py()) if len(w) >= least_length])
                if len(total) > 100_000:
                    yield rows(total)
                    total.clear()
        yield rows(total)

    return run


def word_counts(docs: DataFrame, least_length: int = 7) -> DataFrame:
    """The words of ``text`` with at least ``least_length`` letters, and how often each occurs (n).

    A word is a longest run of Latin letters; only A to Z are lower-cased. Null texts have
    no words. Other columns are ignored.
    """
    found = docs.select("text").mapInArrow(_count(least_length), "word string, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n"))


def _cell(word: Column) -> Column:
    """How many letters of a word are in each group."""
    each = [F.length(word) - F.length(F.translate(word, letters, "")) for letters in LETTER_GROUPS]
    rest = F.length(F.translate(word, "".join(LETTER_GROUPS), ""))
    return F.array(*each, rest)


def _adjacent(cell: Column) -> Column:
    """The cell itself and those that one edit leads to; of two adjacent cells only one lists the other."""
    n = len(LETTER_GROUPS) + 1
    steps = [[0] * n]
    for i in range(n):
        steps.append([int(k == i) for k in range(n)])
        steps += [[int(k == i) - int(k == j) for k in range(n)] for j in range(i)]
    return F.array(*[F.zip_with(cell, F.array(*map(F.lit, step)), lambda a, b: a + b) for step in steps])


def one_edit_apart(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each row, whether one inserted or replaced code point turns ``a`` into ``b``.

    Rows are words as code points; those of ``b`` are as long as those of ``a`` or longer by one.
    """
    size = a.shape[1]
    if b.shape[1] == size:
        return np.count_nonzero(a != b, axis=1) == 1
    end = np.zeros((len(a), 1), bool)  # the first difference is at the end if there is no other
    head = np.argmin(np.hstack([a == b[:, :size], end]), axis=1)
    tail = np.argmin(np.hstack([(a == b[:, 1:])[:, ::-1], end]), axis=1)
    return head + tail >= size


def _letter_counts(codes: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For words given by their code points: rows whose products are minus half the squared distances.

    Code points share 64 columns. Letters in one column can only bring words closer, so no
    pair is lost.
    """
    counts = np.bincount(np.repeat(np.arange(len(sizes)) * 64, sizes) + (codes & 63), minlength=64 * len(sizes))
    counts = counts.reshape(-1, 64).astype(np.float32 if sizes.max(initial=0) < 2048 else np.float64)  # exact in both
    half = (counts * counts).sum(1, keepdims=True) / 2
    one = np.ones_like(half)
    return np.hstack([counts, -half, one]), np.hstack([counts, one, -half])


class _Blocks:
    """One side of some pairs of blocks; all words of a block have the same length."""

    def __init__(self, held: pa.ListArray, side: int):
        flat = held.flatten()
        self.words, self.n = flat.field("word"), flat.field("n")
        ends = np.frombuffer(self.words.buffers()[1], np.int32)[self.words.offset : self.words.offset + len(self.words) + 1]
        text = self.words.buffers()[2].slice(ends[0], ends[-1] - ends[0]).to_pybytes().decode()
        self.codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        sizes = pc.utf8_length(self.words).to_numpy().astype(np.int64)
        self.counts = _letter_counts(self.codes, sizes)[side]
        self.rows = np.concatenate([[0], np.cumsum(held.value_lengths().to_numpy())])
        self.ends = np.concatenate([[0], np.cumsum(sizes)])

    def block(self, k: int) -> tuple[int, np.ndarray, np.ndarray]:
        """Where block k starts, its letter counts, and its words as rows of code points."""
        a, b = self.rows[k], self.rows[k + 1]
        return a, self.counts[a:b], self.codes[self.ends[a] : self.ends[b]].reshape(b - a, -1)


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, _ROWS):
            part = batch.slice(start, _ROWS)
            left, right = _Blocks(part["words"], 0), _Blocks(part["others"], 1)
            us, vs = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
            for k, same in enumerate(part["same"].to_pylist()):
                (i0, a, a_words), (j0, b, b_words) = left.block(k), right.block(k)
                i, j = np.divmod(np.flatnonzero(a @ b.T >= -1), len(b))
                if same:
                    i, j = i[i < j], j[i < j]
                near = one_edit_apart(a_words[i], b_words[j])
                us.append(i0 + i[near])
                vs.append(j0 + j[near])
            u, v = pa.array(np.concatenate(us)), pa.array(np.concatenate(vs))
            yield pa.record_batch({"u": left.words.take(u), "u_n": left.n.take(u), "v": right.words.take(v), "v_n": right.n.take(v)})


def near_words(words: DataFrame, block: int = 256) -> DataFrame:
    """Each pair of words (u, v) one edit apart, once, with how often both occur (u_n, v_n).

    ``words`` has distinct words and n. Cells of more than ``block`` words are dealt into
    several blocks of about that size.
    """
    placed = words.select("word", "n", _cell(F.col("word")).alias("cell"))
    sizes = placed.groupBy("cell").agg(F.ceil(F.count("*") / block).alias("blocks"))
    dealt = placed.join(sizes, "cell").withColumn("part", F.pmod(F.xxhash64("word"), F.col("blocks")))
    blocks = stage(dealt.groupBy("cell", "part").agg(F.collect_list(F.struct("word", "n")).alias("words")), "word-blocks")
    others = blocks.select(F.col("cell").alias("next"), F.col("part").alias("other"), F.col("words").alias("others"))
    pairs = blocks.withColumn("next", F.explode(_adjacent(F.col("cell")))).join(others, "next")
    own = F.col("next") == F.col("cell")
    pairs = pairs.where(~own | (F.col("part") <= F.col("other")))
    return pairs.select("words", "others", (own & (F.col("part") == F.col("other"))).alias("same")).mapInArrow(_compare, "u string, u_n long, v string, v_n long")


def spelling_variants(words: DataFrame, least_count: int = 2, ratio: int = 10) -> DataFrame:
    """Lead rare spellings to the common word that each is most likely meant to be.

    ``words`` has word and n, as :func:`word_counts` gives them; repeated words are added up,
    null words and words that occur less than ``least_count`` times are left out. Words one
    edit apart are near. Returns for each word: word, form (its most frequent near word, the
    first in code-point order on a tie, if that occurs at least ``ratio`` times as often;
    else null), root (where the forms lead to in the end; the word itself without any), n,
    n_near (number of near words) and form_n (how often the form occurs). Other columns are
    ignored.
    """
    if ratio < 2:
        raise ValueError("ratio must be 2 or more")
    counted = words.where("word is not null").groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)
    counted = stage(counted, "words")
    near = stage(near_words(counted), "near-words")
    both = near.select("u", "v", "v_n").union(near.select("v", "u", "u_n")).toDF("word", "other", "other_n")
    best = both.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("other_n")).alias("less"), "other")).alias("best"))
    known = counted.join(best, "word", "left").withColumn("has_form", -F.col("best.less") >= ratio * F.col("n"))
    known = stage(
        known.select("word", F.when(F.col("has_form"), F.col("best.other")).alias("form"), "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"), F.when(F.col("has_form"), -F.col("best.less")).alias("form_n")),
        "forms",
    )
    roots = known.where("form is not null").select("word", F.col("form").alias("root"))
    # each form occurs ratio times as often as the word before it, which bounds the steps; each round doubles them
    steps = math.log(max(counted.agg(F.max("n")).first()[0] or 1, ratio), ratio)
    for _ in range(math.ceil(math.log2(steps + 1))):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("end"))
        roots = stage(roots.join(further, "root", "left").select("word", F.coalesce("end", "root").alias("root")), "roots")
    return known.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
