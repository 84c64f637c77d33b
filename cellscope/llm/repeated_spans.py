"""Removal of long word sequences that occur more than once in a corpus.

A window is ``window`` consecutive words of one text. Every word that lies in a
window found at a second place goes. Counting all windows would shuffle one row
for each word, so the search runs on a sparse de Bruijn graph:

1. In each window the ``k`` consecutive words with the smallest hash are a node;
   equal windows choose equal nodes, and about one word in twelve starts one. An
   edge joins the nodes that follow each other in a text and stands for all words
   between them.
2. A repeated node all of whose places have the same next (previous) edge does
   not branch there. Joined back to the texts, such nodes compact into paths, and
   each place of a path has the same words: all windows inside are repeats.
3. Windows that reach over the end of a path are checked by their own hashes at
   their source coordinates. Only these are counted one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .packed import packed_texts, unpack
from .stages import stage
from .words import Rolling, mixed, word_hashes, words

_END = np.uint64(0)


def _lowest(x: np.ndarray, length: int) -> np.ndarray:
    """The minimum of each ``length`` neighbours."""
    done = 1
    while done < length:
        step = min(done, length - done)
        x = np.minimum(x[: len(x) - step], x[step:])
        done += step
    return x


class Nodes:
    """The nodes of one text: ``at`` their first words, ``ids``, and ``chosen`` by each window."""

    def __init__(self, hashes: np.ndarray, window: int, k: int):
        self.rolling = Rolling(hashes)
        grams = self.rolling.every(k)
        self.chosen = _lowest(grams, window - k + 1)
        padded = np.concatenate([np.full(window - k, ~np.uint64(0)), ~self.chosen, np.full(window - k, ~np.uint64(0))])
        self.at = np.flatnonzero(~_lowest(padded, window - k + 1) == grams)
        self.ids = grams[self.at]

    def edges(self) -> np.ndarray:
        """Before, between and after the nodes: all words from one to the next."""
        between = self.rolling.between(self.at[:-1], self.at[1:]) + mixed(self.ids[1:])
        return np.concatenate([[_END], between, [_END]])


def _graph(window: int, k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, before, after = [], [], []
            for text in batch["text"].to_pylist():
                found = words(text)
                if len(found) >= window:
                    nodes = Nodes(word_hashes(found), window, k)
                    edges = nodes.edges()
                    ids.append(nodes.ids)
                    before.append(edges[:-1])
                    after.append(edges[1:])
            if ids:
                columns = {"node": ids, "before": before, "after": after}
                yield pa.record_batch({c: pa.array(np.concatenate(v).view(np.int64)) for c, v in columns.items()})

    return run


def _places(window: int, k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            docs, ids = [], []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist(), strict=True):
                found = words(text)
                if len(found) >= window:
                    own = np.unique(Nodes(word_hashes(found), window, k).ids)
                    ids.append(own.view(np.int64))
                    docs.append(np.full(len(own), doc_id, np.int64))
            if ids:
                yield pa.record_batch({"node": pa.array(np.concatenate(ids)), "doc_id": pa.array(np.concatenate(docs))})

    return run


def _paths(window: int, k: int):
    """Word ranges inside compacted paths, and the windows at their ends that need a count."""

    def one(found: list[bytes], marks: list[dict]) -> tuple:
        nodes = Nodes(hashes := word_hashes(found), window, k)
        known = np.array([m["node"] for m in marks], np.int64).view(np.uint64)
        order = np.argsort(known)
        known, joins = known[order], np.array([[m["in_one"], m["out_one"]] for m in marks], bool)[order]
        where = np.minimum(np.searchsorted(known, nodes.ids), len(known) - 1)
        repeated = known[where] == nodes.ids
        linked = repeated[:-1] & repeated[1:] & joins[where[:-1], 1] & joins[where[1:], 0]
        first = np.flatnonzero(repeated & np.concatenate([[True], ~linked]))
        last = np.flatnonzero(repeated & np.concatenate([~linked, [True]]))
        starts, ends = nodes.at[first], nodes.at[last] + k
        long = ends - starts >= window
        starts, ends = starts[long], ends[long]
        sure = np.zeros(len(found) + 1, np.int64)
        np.add.at(sure, starts, 1)
        np.add.at(sure, ends - window + 1, -1)
        near = np.minimum(np.searchsorted(known, nodes.chosen), len(known) - 1)
        open_ = (known[near] == nodes.chosen) & (np.cumsum(sure)[: len(nodes.chosen)] == 0)
        places = np.flatnonzero(open_)
        second = Rolling(mixed(hashes + np.uint64(1)))
        return starts, ends, places, nodes.rolling.between(places, places + window).view(np.int64), second.between(places, places + window).view(np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, kinds = ["starts", "ends", "places", "windows", "seconds"], [pa.int32()] * 3 + [pa.int64()] * 2
        for batch in batches:
            rows = []
            for text, marks in zip(batch["packed"], batch["marks"], strict=True):
                marks = marks.as_py()
                rows.append(one(unpack(text.as_py()).split(), marks) if marks else ([],) * 5)
            lists = [[np.asarray(r[i], kind.to_pandas_dtype()) for r in rows] for i, kind in enumerate(kinds)]
            columns = {n: pa.array(x, pa.list_(kind)) for n, x, kind in zip(names, lists, kinds, strict=True)}
            yield pa.record_batch({"doc_id": batch["doc_id"], "packed": batch["packed"]} | columns)

    return run


def _cut(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, removed, texts = [], [], []
            for packed, *marks in zip(*(batch[c].to_pylist() for c in ("packed", "starts", "ends", "hits")), strict=True):
                found = unpack(packed).split()
                starts, ends, hits = (np.array(m or [], np.int64) for m in marks)
                cover = np.zeros(len(found) + 1, np.int64)
                np.add.at(cover, np.concatenate([starts, hits]), 1)
                np.add.at(cover, np.concatenate([ends, hits + window]), -1)
                keep = np.cumsum(cover)[:-1] == 0
                kept = found if keep.all() else [w for w, k in zip(found, keep, strict=True) if k]
                sizes.append(len(found))
                removed.append(len(found) - len(kept))
                texts.append(None if packed is None else b" ".join(kept).decode("utf-8", "surrogatepass"))
            counts = {"n_words": pa.array(sizes, pa.int64()), "n_removed": pa.array(removed, pa.int64())}
            yield pa.record_batch({"doc_id": batch["doc_id"]} | counts | {"kept": pa.array(texts, pa.string())})

    return run


def remove_repeated_spans(docs: DataFrame, window: int = 50, k: int = 12) -> DataFrame:
    """Remove every word of ``docs`` covered by a ``window``-word sequence that also starts elsewhere.

    ``docs`` has doc_id (long) and text; a doc_id that occurs again must have the
    same text. All places of a repeated sequence go, in one text or in many.
    Returns doc_id, n_words, n_removed and kept (the words left, one space between
    them; null for a null text). Texts shorter than ``window`` words stay whole.
    Other columns are ignored.
    """
    texts = docs.select("doc_id", "text")
    graph = texts.mapInArrow(_graph(window, k), "node long, before long, after long")
    one = {f"{new}_one": F.min(c) == F.max(c) for new, c in (("in", "before"), ("out", "after"))}
    repeated = graph.groupBy("node").agg(F.count("*").alias("n"), *(e.alias(c) for c, e in one.items())).where("n > 1")
    places = texts.mapInArrow(_places(window, k), "node long, doc_id long")
    marks = places.join(repeated, "node").groupBy("doc_id").agg(F.collect_set(F.struct("node", "in_one", "out_one")).alias("marks"))

    spans = "doc_id long, packed binary, starts array<int>, ends array<int>, places array<int>, windows array<long>, seconds array<long>"
    paths = stage(packed_texts(docs).join(marks, "doc_id", "left").mapInArrow(_paths(window, k), spans), "paths")
    ends = paths.select("doc_id", F.inline(F.arrays_zip("windows", "seconds", "places")))
    again = ends.groupBy("windows", "seconds").agg(F.count("*").alias("n")).where("n > 1")
    hits = ends.join(again, ["windows", "seconds"]).groupBy("doc_id").agg(F.collect_set("places").alias("hits"))

    known = ["doc_id", "packed", "starts", "ends"]
    settled = paths.where(F.size("places") == 0).select(*known, F.lit(None).cast("array<int>").alias("hits"))
    checked = paths.where(F.size("places") > 0).select(known).join(hits, "doc_id", "left")
    return settled.union(checked).mapInArrow(_cut(window), "doc_id long, n_words long, n_removed long, kept string")
