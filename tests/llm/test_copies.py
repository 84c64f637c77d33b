"""Near copies, repeated spans and near vectors against brute force on small made-up rows."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from cellscope.llm.near_vectors import _in_cells, near_vectors
from cellscope.llm.repeated_spans import remove_repeated_spans


def smallest_reachable(ids, linked):
    """The smallest id that each id reaches, by brute force."""
    root = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a in ids:
            for b in ids:
                if root[a] != root[b] and linked(a, b):
                    root[a] = root[b] = min(root[a], root[b])
                    changed = True
    return root


def edited_texts(seed, copies=60, length=60):
    """Copies of one text with a few changed words, unrelated texts, and odd ones."""
    rng = random.Random(seed)
    base = [f"w{rng.randrange(500)}" for _ in range(length)]
    texts = [None, "", " \t\n", "one", "ONE", "one two", "x " * 300, " ".join(base), " ".join(base).upper()]
    for _ in range(copies):
        words = list(base)
        for _ in range(rng.randrange(4)):
            words[rng.randrange(length)] = f"n{rng.randrange(9)}"
        texts.append(" ".join(words[: length - rng.randrange(3)]))
    texts += [" ".join(f"u{rng.randrange(90)}" for _ in range(rng.randrange(2, 30))) for _ in range(20)]
    return dict(enumerate(texts))


def shingle_set(text, width):
    words = (text or "").lower().split()
    return frozenset(tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))) if words else frozenset()


def test_repeated_spans_equal_brute_force(spark):
    rng = random.Random(4)
    base = [str(rng.randrange(8)) for _ in range(800)]
    texts = {0: None, 1: "", 2: "q " * 40, 3: "a b c", 4: " ".join(str(i % 9) for i in range(50))}
    for i in range(5, 60):
        start = rng.randrange(700)
        words = base[start : start + rng.randrange(90)]
        for _ in range(rng.randrange(4)):
            words.insert(rng.randrange(len(words) + 1), f"z{rng.randrange(30)}")
        texts[i] = " ".join(words)
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    words = {i: (t or "").split() for i, t in texts.items()}
    seen = Counter(tuple(w[j : j + 6]) for w in words.values() for j in range(len(w) - 5))
    for row in remove_repeated_spans(docs, window=6, k=3).collect():
        own = words[row.doc_id]
        gone = {k for j in range(len(own) - 5) if seen[tuple(own[j : j + 6])] > 1 for k in range(j, j + 6)}
        assert (row.n_words, row.n_removed) == (len(own), len(gone))
        assert row.kept == (None if texts[row.doc_id] is None else " ".join(w for k, w in enumerate(own) if k not in gone))


def test_near_vectors_equal_brute_force(spark):
    rng = random.Random(3)
    draw = lambda: [rng.gauss(0, 1) for _ in range(16)]
    centres = [draw() for _ in range(4)]
    vectors = [draw() for _ in range(60)] + [[x + rng.gauss(0, 0.25) for x in c] for c in centres for _ in range(25)] + [centres[0]] * 3
    odd = [None, [], [0.0] * 16, [math.nan] * 16, [math.inf] + [1.0] * 15, [None] * 16]
    rows = list(enumerate(vectors + odd))
    unit = {i: [x / math.hypot(*v) for x in v] for i, v in enumerate(vectors)}
    near = lambda a, b: sum(x * y for x, y in zip(unit[a], unit[b], strict=True)) >= 0.9
    want = smallest_reachable(list(unit), near) | {i: i for i, _ in rows[len(vectors) :]}
    links = {i: sum(near(i, j) for j in unit if j != i) if i in unit else 0 for i, _ in rows}
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in near_vectors(df, shard_size=60).collect()}
    assert got == {i: (links[i], want[i], want[i] == i) for i, _ in rows}


def test_vectors_are_sought_in_few_cells_and_near_pairs_meet(spark):
    rng = np.random.default_rng(3)
    one, turn = rng.normal(size=(2, 2000, 32))
    one /= np.linalg.norm(one, axis=1, keepdims=True)
    turn -= (turn * one).sum(1, keepdims=True) * one
    other = 0.9 * one + math.sqrt(1 - 0.81) * turn / np.linalg.norm(turn, axis=1, keepdims=True)
    df = spark.createDataFrame(list(enumerate(np.vstack([one, other]).tolist())), "vec_id long, unit array<double>")
    rows = {r.vec_id: r for r in _in_cells(df, 40, math.acos(0.9), 0.998).collect()}
    assert len({r.cell for r in rows.values()}) == 40
    assert sum(len(r.around) for r in rows.values()) < 12 * len(rows)
    meet = [rows[i].cell in rows[i + 2000].around or rows[i + 2000].cell in rows[i].around for i in range(2000)]
    assert sum(meet) >= 0.99 * len(meet)
