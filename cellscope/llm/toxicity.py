"""Predict toxicity with a chain of linear classifiers.

The categories are predicted one after the other, and each model also gets the
probabilities of the categories before it. In training these come from models that
did not see the document (out-of-fold predictions), so a later model learns how far the
earlier ones can be trusted on new texts.

Training uses a bounded sample of labelled documents and runs on the driver. The
models are small, and every document is scored where it is read.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_EDGES = ".,;:!?()[]{}\"'*#%|"


def _features(word: str) -> tuple[str, ...]:
    """A word itself and its beginnings, which inflected and compound forms share."""
    word = word.strip(_EDGES)
    return (word, *(word[:n] + "-" for n in range(3, min(8, len(word))))) if word else ()


def _shape(found: list[str], text: str) -> list[float]:
    """Length, variety and the share of letters, all near 0 to 1."""
    n = len(text) or 1
    return [np.log1p(len(found)) / 10, len(set(found)) / (len(found) or 1), sum(map(str.isalpha, text)) / n, n / (len(found) or 1) / 20]


@dataclass
class Link:
    """The model of one category: the features it knows and their weights."""

    category: str
    features: dict[str, int]
    weights: np.ndarray


def _probability(x: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))


def _fit(x: np.ndarray, y: np.ndarray, ridge: float = 0.1) -> np.ndarray:
    """Logistic regression by Newton steps; the last column is the constant. Without rows nothing is in the category."""
    weights = np.zeros(x.shape[1])
    if not len(y):
        weights[-1] = -30
        return weights
    penalty = np.full(x.shape[1], ridge)
    penalty[-1] = 1e-6
    for _ in range(12):
        p = _probability(x, weights)
        slope = x.T @ (y - p) - penalty * weights
        curve = (x * (p * (1 - p))[:, None]).T @ x + np.diag(penalty)
        step = np.linalg.solve(curve, slope)
        weights += step
        if np.abs(step).max() < 1e-4:
            break
    return weights


def _choose(texts: list[str], y: np.ndarray, most: int) -> dict[str, int]:
    """The features whose presence tells most about the category.

    Features are counted in Arrow tables; as Python objects they would take several times the memory.
    """
    counts = pa.table({"feature": pa.array([], pa.string()), "marked": pa.array([], pa.int64()), "n": pa.array([], pa.int64())})
    for start in range(0, len(texts), 256):
        found = pc.split_pattern(pa.array(texts[start : start + 256], pa.string()), " ")
        marked = pa.array(y[start : start + 256].astype(np.int64)).take(pc.list_parent_indices(found))
        new = pa.table({"feature": pc.list_flatten(found), "marked": marked, "n": pa.array(np.ones(len(marked), np.int64))})
        both = pa.concat_tables([counts, new]).group_by("feature", use_threads=False).aggregate([("marked", "sum"), ("n", "sum")])
        counts = both.select(["feature", "marked_sum", "n_sum"]).rename_columns(counts.column_names)
        del found, marked, new, both
        pa.default_memory_pool().release_unused()  # Arrow would keep it for as long as the driver runs
    counts = counts.filter((pc.field("n") > 1) & (pc.field("feature") != "")).sort_by("feature")
    a, b = counts["marked"].to_numpy(), pc.subtract(counts["n"], counts["marked"]).to_numpy()
    n, m = max(1, int(y.sum())), max(1, int(len(y) - y.sum()))
    told = np.abs(a / n - b / m) / np.sqrt((a + b + 1) / (n + m))
    best = counts["feature"].take(pa.array(np.argsort(-told, kind="stable")[:most])).to_pylist()
    del counts
    pa.default_memory_pool().release_unused()
    return {f: i for i, f in enumerate(best)}


def _matrix(words: Iterable[Iterable[str]], shapes: np.ndarray, features: dict[str, int], before: np.ndarray) -> np.ndarray:
    x = np.zeros((len(shapes), len(features)))
    for row, found in zip(x, words, strict=True):
        row[[features[f] for f in found if f in features]] = 1
    return np.hstack([x, shapes, before, np.ones((len(shapes), 1))])


def _read(text: str | None) -> tuple[set[str], list[float]]:
    found = (text or "").lower().split()
    return {f for w in set(found) for f in _features(w)}, _shape(found, text or "")


def _unseen(texts: list[str], y: np.ndarray, shapes: np.ndarray, before: np.ndarray, features: int, folds: int) -> np.ndarray:
    """Each document's probability by a model whose features and weights come from the other folds."""
    fold, unseen = np.arange(len(y)) % folds, np.zeros(len(y))
    for k in range(folds):
        rest = np.flatnonzero(fold != k)
        chosen = _choose([texts[i] for i in rest], y[rest], features)
        x = _matrix((t.split() for t in texts), shapes, chosen, before)
        unseen[fold == k] = _probability(x[fold == k], _fit(x[rest], y[rest]))
    return unseen


def train_chain(
    docs: DataFrame, labels: DataFrame, categories: tuple[str, ...] = ("quality", "toxic"), most: int = 3000, features: int = 400, folds: int = 4
) -> list[Link]:
    """Train one model for each category, in this order.

    ``labels`` has doc_id and a 0/1 column for each category; rows with a null label are
    left out. At most ``most`` labelled documents are used, chosen by a hash of doc_id. A
    category with one label only gets nearly that label everywhere, and without labelled
    documents no text is in any category.
    """
    sample = labels.dropna(subset=["doc_id", *categories]).select("doc_id", *categories).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    marked = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("doc_id", "text", *categories)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [_read(t) for t in batch["text"].to_pylist()]
            values = {"found": pa.array([" ".join(sorted(r[0])) for r in rows], pa.string()), "shape": pa.array([r[1] for r in rows], pa.list_(pa.float64()))}
            yield pa.record_batch({c: batch[c].cast(pa.int64()) for c in ("doc_id", *categories)} | values)

    kinds = ", ".join(f"{c} long" for c in ("doc_id", *categories)) + ", found string, shape array<double>"
    rows = marked.mapInArrow(read, kinds).toArrow().sort_by("doc_id")
    texts = rows["found"].to_pylist()  # split when needed, as sets would take far more memory
    shapes = np.array(rows["shape"].to_pylist(), float).reshape(-1, 4)
    rows = rows.select(categories)
    before = np.zeros((len(texts), 0))
    chain = []
    for category in categories:
        y = rows[category].to_numpy().astype(float)
        chosen = _choose(texts, y, features)
        x = _matrix((t.split() for t in texts), shapes, chosen, before)
        chain.append(Link(category, chosen, _fit(x, y)))
        if category != categories[-1]:
            before = np.hstack([before, _unseen(texts, y, shapes, before, features, folds)[:, None]])
    return chain


def score_chain(docs: DataFrame, chain: list[Link]) -> DataFrame:
    """Add the probability of each category to the rows of ``docs`` (doc_id, text): columns ``p_<category>``.

    Null and empty texts are scored as texts without words.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = {f for link in chain for f in link.features}
        told: dict[str, tuple[str, ...]] = {}
        for batch in batches:
            words, shapes = [], []
            for text in batch["text"].to_pylist():
                found = (text or "").lower().split()
                hits: set[str] = set()
                for word in set(found):
                    if (own := told.get(word)) is None:
                        if len(told) > 300_000:
                            told.clear()
                        own = told[word] = tuple(f for f in _features(word) if f in known)
                    if own:
                        hits.update(own)
                words.append(hits)
                shapes.append(_shape(found, text or ""))
            before = np.zeros((len(words), 0))
            for link in chain:
                x = _matrix(words, np.array(shapes, float).reshape(-1, 4), link.features, before)
                before = np.hstack([before, _probability(x, link.weights)[:, None]])
            new = {f"p_{link.category}": pa.array(before[:, i]) for i, link in enumerate(chain)}
            yield pa.record_batch({c: batch[c] for c in batch.schema.names} | new)

    docs = docs.drop(*(f"p_{link.category}" for link in chain))
    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema) + "".join(f", p_{link.category} double" for link in chain)
    return docs.mapInArrow(score, kinds)
